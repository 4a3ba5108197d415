"""Token counts, ids and texts against the SentencePiece library."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from ridewell.llm.piece_codec import PieceTable, decode_tokens, encode_texts
from ridewell.llm.token_counts import count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def sample_texts(library):
    rng = random.Random(11)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    texts = [None, "", " ", "a", " a", "a ", "  two   gaps  ", "\n\n\tx\r\n", "<s> </s> <unk> <0x41>", "ﬁ ① é 漢字 🙂‍🙂", "\x00\x01", "a　b\xa0c"]
    texts += ["aaaaaaaaaaaaaaaaaaaaaaaa", "=" * 500, "ab" * 2000, "the " * 5000, "🙂" * 300]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(600)]
    texts += ["".join(rng.choices("aeinrst hélo.,0", k=rng.randint(1, 200))) for _ in range(600)]
    return texts


def test_counts_ids_and_round_trip(documents, library):
    texts = sample_texts(library)
    docs = documents(texts).withColumnRenamed("source", "token_ids")
    want = [library.encode(t or "") for t in texts]
    counted = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, MODEL).collect()}
    assert counted == {i: (len((t or "").encode()), len(w), len(w) > 4096) for i, (t, w) in enumerate(zip(texts, want, strict=True))}
    encoded = encode_texts(docs, MODEL)
    ids = {r.doc_id: r.token_ids for r in encoded.collect()}
    assert ids == {i: None if t is None else w for i, (t, w) in enumerate(zip(texts, want, strict=True))}
    assert {r.doc_id: r.text for r in decode_tokens(encoded, MODEL).collect()} == dict(enumerate(texts))


def test_text_without_spaces_is_encoded_in_short_parts(library):
    with open(MODEL, "rb") as file:
        table = PieceTable(file.read())
    rng = random.Random(5)
    text = "".join(rng.choice("的一是在不了有和人这中大为上个国日本語のはにをЖé🙂abcing") for _ in range(30_000))
    ids, bounds = table.encode([text, "a b", text[:70]])
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == library.encode([text, "a b", text[:70]])
    assert max(len(word) for word in table.known.to_pylist()) < 100


def test_decodes_any_ids_as_the_library_does(library):
    with open(MODEL, "rb") as file:
        table = PieceTable(file.read())
    rows = [[1, 450, 2], [3 + 0xC3, 3 + 0xA9], [450, 450], []]
    bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    assert table.decode(np.array(sum(rows, [])), bounds) == library.decode(rows)


def test_empty_table(documents):
    assert count_tokens(documents([]), MODEL).count() == 0
    assert decode_tokens(encode_texts(documents([]), MODEL), MODEL).count() == 0
