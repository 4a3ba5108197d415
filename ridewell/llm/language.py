"""Languages of documents as mixtures, learned from labelled texts.

Every language has a likelihood for each hashed n-gram.  A document is taken as short
stretches of text, each in one of a few languages: expectation-maximisation finds the
proportions, and a language joins the set only if the likelihood gains more than the
penalty for a further parameter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

from ridewell.llm.wordwise import LOWER, buffer, slices

GRAM = 4
BUCKETS = 1 << 16
STRETCH = 32
#: Overlapping n-grams repeat evidence, so each counts for its new byte only.
EVIDENCE = 1 / GRAM
STEPS = 12
UNKNOWN = "und"

FOLD = LOWER.copy()
FOLD[: ord("A")] = FOLD[ord("[") : ord("a")] = FOLD[ord("{") : 0x80] = ord(" ")


class LanguageModel(NamedTuple):
    """``scores[i]`` has the log-likelihoods of the n-grams in ``languages[i]``."""

    languages: list[str]
    scores: np.ndarray


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams that begin at each byte, letters folded, and the offsets of the rows."""
    data, offsets = buffer(texts)
    data = np.concatenate([FOLD[data], np.full(GRAM, ord(" "), np.uint8)]).astype(np.uint32)
    n = int(offsets[-1])
    code = data[:n] | data[1 : n + 1] << 8 | data[2 : n + 2] << 16 | data[3 : n + 3] << 24
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16), offsets


def learn(labelled: DataFrame) -> LanguageModel:
    """Fit n-gram likelihoods from all rows of ``labelled`` that have a ``text`` and a ``lang``.

    What reaches the driver is one count per language and n-gram bucket, whatever the size
    of the corpus.  Without any such row the model knows no language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            hashes, offsets = grams(batch["text"])
            row_lang = batch["lang"].dictionary_encode()
            of_gram = np.repeat(row_lang.indices.to_numpy(), np.diff(offsets)).astype(np.int64)
            found = np.bincount(of_gram * BUCKETS + hashes, minlength=len(row_lang.dictionary) * BUCKETS)
            for lang, own in zip(row_lang.dictionary.to_pylist(), found.reshape(-1, BUCKETS), strict=True):
                counts[lang] = counts.get(lang, 0) + own
        for lang, own in counts.items():
            held = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(held), pa.string()), pa.array(held), pa.array(own[held])], ["lang", "gram", "n"])

    rows = (
        labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    lang = rows["lang"].combine_chunks().dictionary_encode()
    languages = sorted(lang.dictionary.to_pylist())
    place = np.array([languages.index(x) for x in lang.dictionary.to_pylist()], np.int64)
    counts = np.zeros((len(languages), BUCKETS))
    counts[place[lang.indices.to_numpy()], rows["gram"].to_numpy()] = rows["n"].to_numpy()
    smooth = counts + 0.5 + 10 * counts.sum(axis=0) / max(counts.sum(), 1)
    return LanguageModel(languages, (EVIDENCE * np.log(smooth / smooth.sum(axis=1, keepdims=True))).astype(np.float32))


def proportions(scores: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over the stretches of each document.

    ``scores`` has a row per stretch, ``starts`` the first stretch of each document and
    ``chosen`` the languages each may use.  Returns proportions and log-likelihoods.
    """
    counts = np.diff(np.append(starts, len(scores)))
    owner = np.repeat(np.arange(len(starts)), counts)
    allowed = np.where(chosen[owner], scores, -np.inf)
    top = allowed.max(axis=1, keepdims=True)
    likely = np.exp(allowed - top)
    share = chosen / chosen.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        weighted = likely * share[owner]
        total = weighted.sum(axis=1, keepdims=True)
        share = np.add.reduceat(weighted / total, starts, axis=0) / counts[:, None]
    fit = np.log((likely * share[owner]).sum(axis=1)) + top[:, 0]
    return share, np.add.reduceat(fit, starts)


def mixtures(scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each document's proportions over the set of languages with the best penalised likelihood."""
    counts = np.diff(np.append(starts, len(scores)))
    total = np.add.reduceat(scores, starts, axis=0)
    chosen = np.zeros(total.shape, bool)
    chosen[np.arange(len(starts)), total.argmax(axis=1)] = True
    share, fit = chosen.astype(float), total.max(axis=1)
    penalty = 2 + np.log(counts)
    open_ = np.flatnonzero(counts > 1)
    for _ in range(scores.shape[1] - 1):
        if not len(open_):
            break
        # Only the stretches of documents that may still gain a language are looked at again.
        part = np.concatenate([[0], np.cumsum(counts[open_])])
        rows = np.repeat(starts[open_] - part[:-1], counts[open_]) + np.arange(part[-1])
        own, first = scores[rows], part[:-1]
        owner = np.repeat(np.arange(len(open_)), counts[open_])
        now = np.where(chosen[open_][owner], own, -np.inf).max(axis=1, keepdims=True)
        gain = np.add.reduceat(np.maximum(own - now, 0), first, axis=0)
        best = gain.argmax(axis=1)
        hopeful = gain[np.arange(len(open_)), best] > penalty[open_]
        if not hopeful.any():
            break
        wider = chosen[open_]
        wider[np.arange(len(open_)), best] = True
        new_share, new_fit = proportions(own, first, wider)
        better = hopeful & (new_fit - fit[open_] > penalty[open_])
        at = open_[better]
        chosen[at], share[at], fit[at] = wider[better], new_share[better], new_fit[better]
        open_ = at
    return share


def identify(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ()) -> DataFrame:
    """Predict the main language of each whole ``text`` and its share of the text.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row: ``doc_id``, the columns
    named in ``keep``, ``lang_pred``, ``score`` (0 to 1) and ``languages``, the shares of all found.  A text that is null or has no letter is ``und`` with score 0, as is
    every text under a model that knows no language; of equal shares the first name wins.
    """
    names = np.array(model.languages, object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, offsets = grams(batch["text"])
            rows = np.flatnonzero(batch["has_letter"].to_numpy(zero_copy_only=False) & (np.diff(offsets) > 0) & (len(names) > 0))
            lang = np.full(batch.num_rows, UNKNOWN, object)
            score = np.zeros(batch.num_rows)
            found: list[list[tuple[str, float]]] = [[] for _ in lang]
            if len(rows):
                sizes = np.diff(offsets)
                counts = -(-sizes // STRETCH)
                ends = np.cumsum(counts)
                first = np.repeat(offsets[:-1] - STRETCH * (ends - counts), counts) + STRETCH * np.arange(ends[-1])
                scores = np.stack([np.add.reduceat(own[hashes], first) for own in model.scores], axis=1).astype(float)
                filled = np.flatnonzero(counts)
                share = mixtures(scores, (ends - counts)[filled])[np.searchsorted(filled, rows)]
                best = share.argmax(axis=1)
                lang[rows], score[rows] = names[best], np.minimum(share[np.arange(len(rows)), best], 1)
                for row, own in zip(rows, share, strict=True):
                    found[row] = [(model.languages[i], float(own[i])) for i in np.flatnonzero(own > 0)]
            kept = batch.select(["doc_id", *keep])
            shares = pa.array(found, pa.map_(pa.string(), pa.float64()))
            yield kept.append_column("lang_pred", pa.array(lang, pa.string())).append_column("score", pa.array(score)).append_column("languages", shares)

    schema = StructType(
        [
            *docs.select("doc_id", *keep).schema,
            StructField("lang_pred", StringType()),
            StructField("score", DoubleType()),
            StructField("languages", MapType(StringType(), DoubleType())),
        ]
    )
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", *keep, *({"text"} - set(keep)), letters.alias("has_letter")).mapInArrow(predict, schema)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning: a fixed quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify_with_labels(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Learn from the labelled documents that are not held out, then predict every document.

    Adds ``held_out`` to what ``identify`` returns.
    """
    model = learn(docs.where(~is_held_out(F.col("doc_id"))))
    found = identify(docs, model, keep)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages", *keep)
