"""Near-duplicate documents by MinHash.

Universal hash functions give each document's set of word shingles a signature of
minima.  Documents that agree in a band of minima meet in a bucket; signatures, then
the full sets, decide which of them are linked; connected components form the groups.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewell.llm.staging import Staging
from ridewell.llm.wordwise import mixed, ranges_hash, slices, words
from ridewell.operators.components import connected_components

BANDS, ROWS = 48, 7
#: How far an estimate from 336 minima may lie under the true similarity: over five standard deviations.
SLACK = 0.12
BLOCK = 256
#: Members of a bucket that are compared with each other at a time.
CELL = 1024
#: Ids sent to every executor at most: 32 MB of them.
BROADCAST_IDS = 4_000_000

_draws = np.random.default_rng(7)
FACTORS = _draws.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
TERMS = _draws.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each row's sorted distinct shingle hashes; a shorter text is one shingle, one without words has none."""
    found = words(texts, lower=True)
    hashes, bounds = found.windows(size)
    whole = ranges_hash(found.hashes, found.bounds[:-1], found.bounds[1:])
    sets = []
    for row, count in enumerate(np.diff(found.bounds)):
        if count < size:
            sets.append(whole[row : row + min(count, 1)])
            continue
        ordered = np.sort(hashes[bounds[row] : bounds[row + 1]])
        sets.append(ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])])
    return sets


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """Per document with words: shingle count, a 128-bit key of the whole set, 8 bits of each minimum, band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch["text"], shingle)
            sizes = np.array([len(s) for s in sets])
            held = np.flatnonzero(sizes)
            keys = np.zeros((2, len(sets)), np.uint64)
            minima = np.zeros((len(sets), BANDS * ROWS), np.uint32)
            if len(held):
                values = np.concatenate(sets)
                starts = np.concatenate([[0], np.cumsum(sizes[held])[:-1]])
                keys[0, held] = np.add.reduceat(values, starts)
                keys[1, held] = np.add.reduceat(mixed(values), starts)
                short, out = (values >> np.uint64(32)).astype(np.uint32), np.empty(len(values), np.uint32)
                for i, (factor, term) in enumerate(zip(FACTORS, TERMS, strict=True)):
                    np.multiply(short, factor, out=out)
                    np.add(out, term, out=out)
                    minima[held, i] = np.minimum.reduceat(out, starts)
            first = np.arange(len(sets) * BANDS) * ROWS
            bands = ranges_hash(minima.ravel().astype(np.uint64), first, first + ROWS).view(np.int64)
            offsets = np.arange(len(sets) + 1, dtype=np.int32)
            coarse = (minima * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(sizes, pa.int64()),
                    pa.array(keys[0].view(np.int64)),
                    pa.array(keys[1].view(np.int64)),
                    pa.array([row.tobytes() for row in coarse], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets * BANDS), pa.array(bands)),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"],
            )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, bands array<long>"
    return docs.mapInArrow(sign, schema)


def alike(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The pairs whose signatures do not rule out a similarity of ``percent``."""
    least = percent / 100 - SLACK

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, two = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for c in ("one", "two"))
                yield batch.select(["doc", "hub"]).filter(pa.array((one == two).mean(axis=1) >= least))

    return (
        pairs.join(signed.select(F.col("doc_id").alias("doc"), F.col("signature").alias("one")), "doc")
        .join(signed.select(F.col("doc_id").alias("hub"), F.col("signature").alias("two")), "hub")
        .select("doc", "hub", "one", "two")
        .mapInArrow(compare, "doc long, hub long")
    )


def hub_pairs(buckets: DataFrame, percent: int) -> DataFrame:
    """Pairs of each bucket's members with its hub, the smallest document in it."""
    hubs = buckets.groupBy("band", "key").agg(F.min(F.struct("doc_id", "n_shingles")).alias("hub"))
    of_size = 100 * F.least("n_shingles", "hub.n_shingles") >= percent * F.greatest("n_shingles", "hub.n_shingles")
    pairs = buckets.join(hubs, ["band", "key"]).where((F.col("doc_id") != F.col("hub.doc_id")) & of_size)
    return pairs.select(F.col("doc_id").alias("doc"), F.col("hub.doc_id").alias("hub")).distinct()


CELL_KEYS = ["band", "key", "low", "high"]


def by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one cell at a time, from batches sorted by cell."""
    waiting: list[pa.RecordBatch] = []
    for batch in itertools.chain(batches, [None]):
        waiting += [batch] if batch is not None else []
        if not waiting:
            return
        rows = pa.Table.from_batches(waiting)
        cell = np.stack([rows[c].to_numpy() for c in CELL_KEYS])
        cuts = [0, *(np.flatnonzero((cell[:, 1:] != cell[:, :-1]).any(axis=0)) + 1), *([rows.num_rows] if batch is None else [])]
        for start, end in itertools.pairwise(cuts):
            yield rows.slice(start, end - start)
        waiting = rows.slice(cuts[-1]).to_batches()  # the last cell may go on in the next batch


def alike_members(labelled: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Members of a bucket whose signatures are close to others of another component.

    Returns a row per member and cell with its ``partners`` there, so the result does not grow
    with the number of pairs.  A large bucket is dealt into cells of two parts each, which any
    number of tasks share; a pair that meets in several buckets is noted in the first.
    """
    least = percent / 100 - SLACK
    parts = labelled.groupBy("band", "key").agg(F.ceil(F.count("doc_id") / CELL).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), "parts")
    cells = (
        labelled.join(parts, ["band", "key"])
        .select("*", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
        .join(signed.select("doc_id", "signature", "bands"), "doc_id")
        .select("band", "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "doc_id", "label", "n_shingles", "signature", "bands")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_cell(batches):
            ids, labels, sizes = (rows[c].to_numpy() for c in ("doc_id", "label", "n_shingles"))
            minima = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)
            bands, band = rows["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1), rows["band"][0].as_py()
            partners: dict[int, list[int]] = {}
            for i in range(1, len(ids)):
                fits = (labels[:i] != labels[i]) & (100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i]))
                others = np.flatnonzero(fits)
                others = others[(minima[others] == minima[i]).mean(axis=1) >= least]
                others = others[(bands[others] == bands[i]).argmax(axis=1) == band]
                if len(others):
                    partners[i] = ids[others].tolist()
                    for other in others.tolist():
                        partners.setdefault(other, [])
            held = rows.select(CELL_KEYS + ["doc_id"]).take(pa.array(list(partners), pa.int64()))
            yield from held.append_column("partners", pa.array(list(partners.values()), pa.list_(pa.int64()))).to_batches()

    schema = "band int, key long, low long, high long, doc_id long, partners array<long>"
    return cells.repartition(*CELL_KEYS).sortWithinPartitions(*CELL_KEYS).mapInArrow(compare, schema)


def confirmed_members(members: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The links between ``members`` and their partners, confirmed on full sets where the texts of a cell meet."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_cell(batches):
            sets = dict(zip(rows["doc_id"].to_pylist(), shingle_sets(rows["text"].combine_chunks(), shingle), strict=True))
            links = []
            for doc, partners in zip(rows["doc_id"].to_pylist(), rows["partners"].to_pylist(), strict=True):
                for other in partners:
                    common = len(np.intersect1d(sets[doc], sets[other], assume_unique=True))
                    if 100 * common >= percent * (len(sets[doc]) + len(sets[other]) - common):
                        links.append((doc, other))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["doc", "hub"])

    rows = members.join(texts_of(members.select("doc_id"), docs), "doc_id").select(*CELL_KEYS, "doc_id", "partners", "text")
    return rows.repartition(*CELL_KEYS).sortWithinPartitions(*CELL_KEYS).mapInArrow(compare, "doc long, hub long")


def texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one of ``ids``; a number of ids known to be small spares the texts a shuffle."""
    ids = ids.distinct()
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")


def confirmed(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity.

    Pairs of one hub are dealt into blocks; a block's first row is the hub, and the
    rows after it are compared with that one set, so a popular hub neither fills a
    task nor is sent with each of its pairs.
    """
    blocks = pairs.groupBy("hub").agg(F.ceil(F.count("doc") / BLOCK).alias("blocks"))
    dealt = pairs.join(blocks, "hub").select("doc", "hub", F.pmod(F.xxhash64("doc"), "blocks").alias("block"))
    wanted = dealt.select("hub", "block", F.lit(False).alias("is_hub"), F.col("doc").alias("doc_id")).union(
        dealt.select("hub", "block", F.lit(True), "hub").distinct()
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = np.zeros(0, np.uint64)
        for batch in slices(batches):
            links = []
            rows = zip(*(batch[c].to_pylist() for c in ("hub", "is_hub", "doc_id")), shingle_sets(batch["text"], shingle), strict=True)
            for hub, is_hub, doc, own in rows:
                if is_hub:
                    current = own
                    continue
                common = len(np.intersect1d(current, own, assume_unique=True))
                if 100 * common >= percent * (len(current) + len(own) - common):
                    links.append((doc, hub))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["doc", "hub"])

    return (
        wanted.join(texts_of(wanted.select("doc_id"), docs), "doc_id")
        .repartition("hub", "block")
        .sortWithinPartitions("hub", "block", F.desc("is_hub"))
        .select("hub", "is_hub", "doc_id", "text")
        .mapInArrow(compare, "doc long, hub long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``shingle``-word sequences are ``percent`` alike or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links) and ``kept`` (true for that smallest document).  Texts that
    are null or without words have no shingles and stay alone; rows that repeat a
    doc_id share its group; rows without a doc_id have no group and are kept.

    Documents with equal sets are one from the start.  In each bucket one document, the
    hub, stands for the others; only in buckets that still hold several components are the
    signatures of all members compared.  A large group of alike documents so costs one
    comparison per member, and no link within a bucket is lost.
    """
    staging = Staging(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = staging.write(signatures(docs, shingle))
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    joined = filled.select("doc_id", "n_shingles", "set_a", "set_b").join(sets, ["set_a", "set_b"])
    members = staging.write(joined.select("doc_id", "n_shingles", "first_id").distinct())
    first = staging.write(
        filled.join(members.where("doc_id = first_id").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    )
    rows = first.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    shared = rows.groupBy("band", "key").agg(F.count("key").alias("n")).where("n > 1").drop("n")
    buckets = staging.write(rows.join(shared, ["band", "key"]))
    pairs = staging.write(alike(hub_pairs(buckets, percent), first, percent))
    links = staging.write(confirmed(pairs, docs, shingle, percent))
    groups = connected_components(links, staging.write)
    labels = groups.select(F.col("node").alias("doc_id"), F.col("low").alias("label"))
    labelled = buckets.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    split = labelled.groupBy("band", "key").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b")
    labelled = staging.write(labelled.join(split.select("band", "key"), ["band", "key"]))
    close = staging.write(alike_members(labelled, first, percent))
    more = staging.write(confirmed_members(close, docs, shingle, percent))
    if not more.isEmpty():
        groups = connected_components(links.union(more), staging.write)
    labels = groups.select(F.col("node").alias("first_id"), F.col("low").alias("label"))
    members = members.join(labels, "first_id", "left").withColumn("first_id", F.coalesce("label", "first_id"))
    members = members.groupBy(F.col("doc_id").alias("member")).agg(F.min("first_id").alias("component_id"))
    result = (
        signed.join(members, F.col("doc_id") == F.col("member"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
    result = staging.write(result)
    staging.drop(result)
    return result
