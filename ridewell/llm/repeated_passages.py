"""Removal of long passages that an earlier document already holds.

The corpus is read as a de Bruijn graph: every window of ``window`` consecutive words
is an edge.  Consecutive edges that share the same anchor (the least hash of the short
word sequences inside them) form a path.  A path that returns unchanged in other
documents never branches, so it stays one row through the joins; only where paths with
a common anchor differ are their edges told apart one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewell.llm.staging import Staging
from ridewell.llm.wordwise import ranges_hash, slices, words


def least_anchor(anchors: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    reach, least = 1, anchors
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def paths(docs: DataFrame, window: int) -> DataFrame:
    """Per document the paths of its windows: anchor, hash of the path, first window and number of windows."""
    size = max(window // 5, 1)

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = words(batch["text"])
            edges, bounds = found.windows(window)
            if not len(edges):
                continue
            counts = np.diff(bounds)
            first = np.repeat(found.bounds[:-1] - bounds[:-1], counts) + np.arange(len(edges))
            grams = np.arange(len(found.hashes) - size + 1)
            anchors = least_anchor(ranges_hash(found.hashes, grams, grams + size), window - size + 1)[first]
            new = np.concatenate([[True], anchors[1:] != anchors[:-1]])
            new[bounds[:-1][counts > 0]] = True
            starts = np.flatnonzero(new)
            ends = np.concatenate([starts[1:], [len(edges)]])
            row = np.searchsorted(bounds, starts, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(row)),
                    pa.array(anchors[starts].view(np.int64)),
                    pa.array(ranges_hash(edges, starts, ends).view(np.int64)),
                    pa.array((starts - bounds[row]).astype(np.int32)),
                    pa.array((ends - starts).astype(np.int32)),
                ],
                ["doc_id", "anchor", "path", "start", "length"],
            )

    return docs.mapInArrow(trace, "doc_id long, anchor long, path long, start int, length int")


def edges_of(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The single edges of the ``wanted`` paths, read from the source text at their coordinates."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            edges, bounds = words(batch["text"]).windows(window)
            places = pa.table({"row": np.arange(batch.num_rows)}).append_column("paths", batch["paths"])
            row = np.repeat(places["row"].to_numpy(), batch["paths"].value_lengths().to_numpy())
            path = batch["paths"].flatten()
            anchor, start, length = (path.field(i).to_numpy() for i in range(3))
            each = np.repeat(np.arange(len(row)), length)
            step = np.arange(len(each)) - np.repeat(np.cumsum(length) - length, length)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(row[each])),
                    pa.array(anchor[each]),
                    pa.array(edges[bounds[row[each]] + start[each] + step].view(np.int64)),
                    pa.array((start[each] + step).astype(np.int32)),
                ],
                ["doc_id", "anchor", "edge", "start"],
            )

    places = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "length")).alias("paths"))
    return (
        docs.join(places, "doc_id").select("doc_id", "text", "paths")
        .mapInArrow(read, "doc_id long, anchor long, edge long, start int")
    )


def repeated_spans(docs: DataFrame, window: int, staging: Staging) -> DataFrame:
    """Source coordinates of the runs of windows that also start in a document with a smaller doc_id.

    Returns ``(doc_id, start, length)``: ``length`` consecutive windows from word ``start`` on.
    """
    places = staging.write(paths(docs, window).where("doc_id IS NOT NULL"))
    known = staging.write(places.groupBy("anchor", "path").agg(F.min("doc_id").alias("first_id")))
    branching = (
        known.groupBy("anchor").agg(F.min("first_id").alias("a"), F.max("first_id").alias("b")).where("a < b").select("anchor")
    )
    judged = known.join(branching.withColumn("branches", F.lit(True)), "anchor", "left")
    # A path first seen elsewhere is repeated whole; one first seen here matters only if it branches.
    open_or_repeated = staging.write(
        places.join(judged, ["anchor", "path"])
        .where("doc_id > first_id OR branches")
        .select("doc_id", "anchor", "start", "length", (F.col("doc_id") > F.col("first_id")).alias("repeated"))
    )
    edges = staging.write(edges_of(docs, open_or_repeated.where("NOT repeated"), window))
    first = edges.groupBy("anchor", "edge").agg(F.min("doc_id").alias("first_id"))
    single = edges.join(first, ["anchor", "edge"]).where("doc_id > first_id").select("doc_id", "start", F.lit(1).alias("length"))
    return open_or_repeated.where("repeated").select("doc_id", "start", "length").union(single)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by ``window`` words in a row that an earlier document holds too.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Earlier means a
    smaller doc_id, and all documents are judged as given, not by what is left of them.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``,
    the words that stay, joined by single spaces.  A null text has no words.  Repeats
    within one document or between rows of one doc_id stay, as do rows without a doc_id.
    """
    staging = Staging(docs.sparkSession, "repeated-passages")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    spans = repeated_spans(docs, window, staging)
    spans = staging.write(spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, removed, texts = [], [], []
            for text, found in zip(batch["text"].cast(pa.large_binary()).to_pylist(), batch["spans"], strict=True):
                left = total = (text or b"").split()
                if found.is_valid:
                    start, length = (found.values.field(i).to_numpy() for i in (0, 1))
                    change = np.zeros(len(total) + 1, np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + length + window - 1, -1)
                    left = [total[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                counts.append(len(total))
                removed.append(len(total) - len(left))
                texts.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    schema = "doc_id long, n_words long, n_removed long, text string"
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)
