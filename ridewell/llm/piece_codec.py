"""Encoding to and decoding from the token ids of a SentencePiece model, in numpy batches.

Distinct words of equal length advance together through a Viterbi search, one character
a step.  Hashes of all substrings that end there probe the sorted keys of the vocabulary,
and the best-scoring last piece is stored as a backpointer.

The models read here are byte-pair models, whose result is not the segmentation with the
best sum of scores but the one that their merges reach.  A segmentation is that one exactly
if no merge would have crossed from any piece to the next, so a candidate scores 1 if it
can follow the piece before it and 0 if not; one candidate at most scores 1.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ridewell.llm.token_counts import GAP
from ridewell.llm.wordwise import BASE, buffer, slices

NEVER = 2**62
#: Text encoded at a time: enough that most words of a slice are repeats.
SLICE_BYTES = 4 << 20
#: Tokens decoded at a time.
SLICE_TOKENS = 1 << 18
#: An odd factor that carries low bits to the top, where keys are told apart first.
SPREAD = np.uint64(0xD6E8FEB86659FD93)
#: Words that advance together; their arrays stay in the processor's cache.
GROUP = 8192
#: Characters from which a word is cut where no merge can cross.
LONG_WORD = 64
#: Encoded words remembered before starting afresh.
KNOWN_WORDS = 1_000_000
POWERS = np.array([pow(BASE, k, 2**64) for k in range(1 << 10)], np.uint64)


class SortedKeys:
    """Sorted hash keys with their values; the top bits of a key tell where in the order to look."""

    SHIFT = np.uint64(46)

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        at = np.argsort(keys)
        self.keys, self.values = np.append(keys[at], np.uint64(0)), np.append(values[at], 0)
        tops = np.arange((1 << 18) + 1, dtype=np.uint64)
        self.first = np.searchsorted(keys[at] >> self.SHIFT, tops)
        self.held = self.first[1:] > self.first[:-1]

    def probe(self, keys: np.ndarray, missing: int) -> np.ndarray:
        """The value of each key, or ``missing``."""
        result = np.full(len(keys), missing, np.int64)
        top = (keys >> self.SHIFT).astype(np.intp)
        row = np.flatnonzero(self.held[top])
        wanted, top = keys[row], top[row]
        at, end = self.first[top], self.first[top + 1]
        while len(at):
            hit = self.keys[at] == wanted
            result[row[hit]] = self.values[at[hit]]
            at = at + 1
            go = ~hit & (at < end)
            at, end, wanted, row = at[go], end[go], wanted[go], row[go]
        return result


class PieceTable:
    """The vocabulary as arrays: hash keys, the two parts of each piece and its place in the order of merges."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.get_piece_size())
        pieces = [self.processor.id_to_piece(i) for i in ids]
        special = {i for i in ids if self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_byte(i)}
        normal = [i for i in ids if i not in special]
        self.fallback = {int(pieces[i][1:-1], 16): i for i in ids if self.processor.is_byte(i)}
        self.unknown = self.processor.unk_id()
        self.longest = max(len(pieces[i]) for i in normal)
        by_name = {pieces[i]: i for i in normal}
        self.order = np.full(len(pieces) + 1, -1, np.int64)  # the last place is for a character without a piece
        ranked = sorted((i for i in normal if len(pieces[i]) > 1), key=lambda i: -self.processor.get_score(i))
        self.order[ranked] = np.arange(len(ranked))
        #: All pairs of neighbours inside pieces: a merge can only cross between two such characters.
        self.neighbours = np.unique([ord(a) << 32 | ord(b) for i in ranked for a, b in itertools.pairwise(pieces[i])])
        self.parts = np.full((len(pieces) + 1, 2), -1, np.int64)
        joins = {}
        for i in ranked:
            text = pieces[i]
            for cut in range(1, len(text)):
                if text[:cut] in by_name and text[cut:] in by_name:
                    joins[by_name[text[:cut]], by_name[text[cut:]]] = i
        table = np.array([(a, b, i) for (a, b), i in joins.items()], np.int64).reshape(-1, 3)
        self.joins = SortedKeys(pair_keys(table[:, 0], table[:, 1]), self.order[table[:, 2]])
        for i in ranked:
            self.parts[i] = self._last_merge(pieces[i], by_name)
        keys = np.array([substring_key(text) for text in (pieces[i] for i in normal)], np.uint64)
        self.pieces = SortedKeys(keys, np.array(normal, np.int64))
        texts = [b"" if i in special else pieces[i].replace(GAP, " ").encode() for i in ids]
        for value, i in self.fallback.items():
            texts[i] = bytes([value])
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.byte_bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])

        self.forget()

    def forget(self) -> None:
        """Start without encoded words: the tokens of known word ``i`` are ``counts[i]`` from ``starts[i]`` of ``coded``."""
        self.known = pa.array([], pa.large_string())
        self.coded, self.starts, self.counts = np.zeros((3, 0), np.int32)

    def _last_merge(self, text: str, by_name: dict[str, int]) -> tuple[int, int]:
        """The two pieces whose merge completes ``text``; merges must come in the order of their ranks."""
        parts, before = list(text), -1
        while True:
            merges = [(self.order[by_name[a + b]], at) for at, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in by_name]
            if not merges or min(merges)[0] < before:
                raise ValueError(f"the model does not build its piece {text!r} by merges in order")
            before, at = min(merges)
            if len(parts) == 2:
                return by_name[parts[0]], by_name[parts[1]]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def follows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the merges leave each ``left`` and ``right`` apart.

        Takes back the merges inside both pieces, latest first, and looks for a merge across
        their border that would have come before the one just taken back.
        """
        apart = np.ones(len(left), bool)
        rows, left, right, until = np.arange(len(left)), left.copy(), right.copy(), np.full(len(left), NEVER)
        while len(rows):
            crossing = self.joins.probe(pair_keys(left, right), NEVER)
            apart[rows[crossing < until]] = False
            of_left, of_right = self.order[left], self.order[right]
            go = (crossing >= until) & (np.maximum(of_left, of_right) >= 0)
            rows, left, right, of_left, of_right = (x[go] for x in (rows, left, right, of_left, of_right))
            undo_left = of_left > of_right
            # Of equal merges the leftmost comes first, so one across the border precedes its twin in the right piece.
            until = np.where(undo_left, of_left, of_right + 1)
            left, right = np.where(undo_left, self.parts[left, 1], left), np.where(undo_left, right, self.parts[right, 0])
        return apart

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words of one length: token ids word by word, and the number of tokens of each."""
        n, length = len(words), len(words[0])
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(n, length)
        sums = np.zeros((length + 1, n), np.uint64)
        for end in range(length):
            sums[end + 1] = sums[end] * np.uint64(BASE) + chars[:, end] + np.uint64(1)
        none = len(self.order) - 1
        last = np.full((length + 1, n), none, np.int64)  # before the first character no merge can cross
        back = np.zeros((length + 1, n), np.int32)
        for end in range(1, length + 1):
            sizes = np.arange(1, min(end, self.longest) + 1)
            found = self.pieces.probe(((sums[end] - sums[end - sizes] * POWERS[sizes, None]) * SPREAD).ravel(), -1)
            found[:n][found[:n] < 0] = none
            candidate = np.flatnonzero(found >= 0)
            piece, (size, word) = found[candidate], np.divmod(candidate, n)
            fits = self.follows(last[end - 1 - size, word], piece)
            last[end, word[fits]], back[end, word[fits]] = piece[fits], size[fits] + 1
        tokens, owners, places = [], [], []
        rows, end = np.arange(n), np.full(n, length)
        while len(rows):
            tokens.append(last[end, rows])
            owners.append(rows)
            places.append(end)
            end = end - back[end, rows]
            rows, end = rows[end > 0], end[end > 0]
        token, owner, place = map(np.concatenate, (tokens, owners, places))
        at = np.lexsort((place, owner))
        token, owner, place = token[at], owner[at], place[at]
        lost = np.flatnonzero(token == none)
        if len(lost):
            spelled = [self.spell(chr(chars[owner[i], place[i] - 1])) for i in lost]
            times = np.ones(len(token), np.int64)
            times[lost] = [len(s) for s in spelled]
            token, owner = np.repeat(token, times), np.repeat(owner, times)
            token[token == none] = np.concatenate(spelled)
        return token.astype(np.int32), np.bincount(owner, minlength=n)

    def spell(self, char: str) -> list[int]:
        """The tokens of a character without a piece: its bytes, or unknown in a model without them."""
        return [self.fallback[b] for b in char.encode()] if self.fallback else [self.unknown]

    def learn(self, words: pa.Array) -> None:
        """Encode new words, those of equal length together, and remember their tokens."""
        lengths = pc.utf8_length(words).to_numpy()
        starts, counts = np.zeros((2, len(words)), np.int32)
        coded, size = [self.coded], len(self.coded)
        by_length = np.argsort(lengths, kind="stable")
        for group in np.split(by_length, np.flatnonzero(np.diff(lengths[by_length])) + 1):
            for at in range(0, len(group), GROUP):
                part = group[at : at + GROUP]
                tokens, counts[part] = self.segment(words.take(pa.array(part)).to_pylist())
                starts[part] = size + np.cumsum(counts[part]) - counts[part]
                coded.append(tokens)
                size += len(tokens)
        self.known = pa.concat_arrays([self.known, words])
        self.coded = np.concatenate(coded)
        self.starts, self.counts = np.append(self.starts, starts), np.append(self.counts, counts)

    def cut(self, word: str) -> list[str]:
        """The parts of a word between which no merge can cross, so that each is encoded by itself."""
        chars = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.int64)
        apart = np.flatnonzero(~np.isin(chars[:-1] << 32 | chars[1:], self.neighbours)) + 1
        return [word[a:b] for a, b in itertools.pairwise([0, *apart.tolist(), len(word)])]

    def cut_long_words(self, words: pa.Array, row_ends: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Cut the long ones of ``words``, such as whole sentences without spaces; many of their parts are alike."""
        long = np.flatnonzero(pc.utf8_length(words).to_numpy() > LONG_WORD)
        if not len(long):
            return words, row_ends
        counts, cut, done = np.ones(len(words), np.int64), [], 0
        for at in long.tolist():
            parts = self.cut(words[at].as_py())
            counts[at] = len(parts)
            cut += [words.slice(done, at - done), pa.array(parts, pa.large_string())]
            done = at + 1
        ends = np.concatenate([[0], np.cumsum(counts)])
        return pa.concat_arrays([*cut, words.slice(done)]), ends[row_ends]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the bounds of each text among them."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        words, row_ends = self.cut_long_words(*gap_words(pa.array(self.processor.normalize(texts), pa.large_string())))
        words = words.dictionary_encode()
        place = pc.index_in(words.dictionary, value_set=self.known)
        new = place.is_null().to_numpy(zero_copy_only=False)
        place = place.fill_null(0).to_numpy().copy()
        place[new] = len(self.known) + np.arange(new.sum())
        self.learn(words.dictionary.filter(pa.array(new)))
        word = place[words.indices.to_numpy()]
        sizes = self.counts[word]
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        take = np.repeat((self.starts[word] - ends[:-1]).astype(np.int32), sizes)
        take += np.arange(ends[-1], dtype=np.int32)
        return self.coded[take], ends[row_ends]

    def decode(self, tokens: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each row of token ids; bytes that are no UTF-8 become U+FFFD."""
        sizes = np.diff(self.byte_bounds)[tokens]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        take = np.repeat(self.byte_bounds[:-1][tokens] - ends[:-1], sizes) + np.arange(ends[-1])
        data, cuts = self.bytes[take].tobytes(), ends[bounds]
        return [data[a:b].removeprefix(b" ").decode(errors="replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def gap_words(normalized: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of normalized texts, each with the gaps before it, and the bounds of each text among them."""
    data, offsets = buffer(normalized)
    one, two, three = GAP.encode()
    gap = np.zeros(len(data), bool)
    gap[:-2] = (data[:-2] == one) & (data[1:-1] == two) & (data[2:] == three)
    first = gap.copy()
    first[3:] &= ~gap[:-3]
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(first)
    cuts = pa.py_buffer(np.append(starts, len(data)))
    return pa.LargeStringArray.from_buffers(len(starts), cuts, pa.py_buffer(data)), np.searchsorted(starts, offsets)


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * 2**32 + right).astype(np.uint64) * SPREAD


def substring_key(text: str) -> int:
    """The hash that ``segment`` computes for the same characters."""
    total = 0
    for char in text:
        total = (total * BASE + ord(char) + 1) % 2**64
    return total * int(SPREAD) % 2**64


@functools.lru_cache(maxsize=1)
def piece_table(model: bytes) -> PieceTable:
    """The tables of a model, built once in each Python worker."""
    return PieceTable(model)


def _model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model_path: str, keep: Sequence[str] = ()) -> DataFrame:
    """Encode each ``text`` to the token ids of the model, without begin or end.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row: ``doc_id``, the columns
    named in ``keep``, and ``token_ids``, null for a null text and empty for an empty one.
    """
    model = _model(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE_BYTES):
            tokens, bounds = piece_table(model).encode([text or "" for text in batch["text"].to_pylist()])
            ids = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(tokens), mask=batch["text"].is_null())
            yield batch.select(["doc_id", *keep]).append_column("token_ids", ids)

    kept = docs.select("doc_id", *keep).schema
    schema = StructType([*kept, StructField("token_ids", ArrayType(IntegerType()))])
    return docs.select("doc_id", *keep, *({"text"} - set(keep))).mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, model_path: str) -> DataFrame:
    """Turn ``token_ids`` back into ``text``, keeping all other columns of ``encoded``.

    Control tokens give no text; null ids give a null text.  Texts come back as they were,
    except that the gap sign of the model itself returns as a space.
    """
    model = _model(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "token_ids", SLICE_TOKENS):
            ids = batch["token_ids"]
            bounds = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            texts = piece_table(model).decode(ids.flatten().to_numpy(), bounds.astype(np.int64))
            yield batch.append_column("text", pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)))

    kept = encoded.drop("text")
    return kept.mapInArrow(decode, StructType([*kept.schema, StructField("text", StringType())]))
