"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Lloyd's rounds run over cover trees.  Vectors are cut into blocks, and each block keeps a
tree for each part: a node's points lie within its radius of its centre, and its children
halve that radius.  If no other entry can be nearest to any point of a node, all of them
take the centre's entry, and their sum is a difference of cumulative sums.  Only nodes in
doubt are opened, down to single points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewell.llm.staging import Staging

#: Vectors that share trees; a task holds one such block at a time.
BLOCK_ROWS = 2048
LEAF = 4
#: Squared distances between smaller components are exact as floats, and between those under LARGEST as 64-bit integers.
SMALL, LARGEST = 1 << 22, 1 << 27
#: ``first`` is a node's first child and ``children`` their number; its points are ``start`` to ``end``.
NODE = np.dtype([("start", np.int32), ("end", np.int32), ("first", np.int32), ("children", np.int32), ("radius", np.float64)])


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every entry."""
    if max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)) >= SMALL:
        return np.stack([((points - entry) ** 2).sum(axis=1) for entry in entries], axis=1)
    a, b = points.astype(float), entries.astype(float)
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of ``points`` and the nodes over it; the first point of a node is its centre."""
    order, spans, nodes = np.arange(len(points)), [(0, len(points))], []
    for start, end in spans:
        own = points[order[start:end]].astype(float)
        radius = np.sqrt(((own - own[0]) ** 2).sum(axis=1).max())
        first, groups = len(spans), 0
        if radius and end - start > LEAF:
            group, left = np.empty(end - start, np.int64), np.arange(end - start)
            while len(left):
                near = ((own[left] - own[left[0]]) ** 2).sum(axis=1) <= (radius / 2) ** 2
                group[left[near]] = groups
                left, groups = left[~near], groups + 1
            order[start:end] = order[start:end][np.argsort(group, kind="stable")]
            edges = start + np.concatenate([[0], np.cumsum(np.bincount(group))])
            spans += zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)
        nodes.append((start, end, first, groups, radius))
    return order, np.array(nodes, NODE)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def nearest_entries(points: np.ndarray, nodes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of the ordered ``points`` (starts and ends) and the nearest entry of all points in each.

    Equal distances go to the lower entry.
    """
    found = []
    open_ = nodes[:1]
    while len(open_):
        distances = squared_distances(points[open_["start"]], entries)
        best = distances.argmin(axis=1)
        two = np.sqrt(np.partition(distances, 1, axis=1)[:, :2]) if len(entries) > 1 else np.tile([0, np.inf], (len(open_), 1))
        # A little more than the radius makes up for the rounding of roots.
        sure = (open_["radius"] == 0) | (two[:, 1] - two[:, 0] > 2.000001 * open_["radius"] + 1e-6)
        found.append((open_["start"][sure], open_["end"][sure], best[sure]))
        doubt = open_[~sure]
        leaves = doubt[doubt["children"] == 0]
        single = _ranges(leaves["start"], leaves["end"] - leaves["start"])
        found.append((single, single + 1, squared_distances(points[single], entries).argmin(axis=1)))
        inner = doubt[doubt["children"] > 0]
        open_ = nodes[_ranges(inner["first"], inner["children"])]
    starts, ends, best = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(starts)
    return starts[order], ends[order], best[order]


def _plant(batches: Iterator[pa.RecordBatch], parts: int, keep: list[str]) -> Iterator[pa.RecordBatch]:
    """One row per block: its vectors, what is kept of their rows, and the order and nodes of each part's tree."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            vectors = block["vector"].flatten().to_numpy().reshape(block.num_rows, -1)
            if np.abs(vectors).max() >= LARGEST:
                raise ValueError(f"components must be under {LARGEST}")
            trees = [cover_tree(part) for part in np.split(vectors, parts, axis=1)]
            row = [[vectors.tobytes()], [[o.astype(np.int32).tobytes() for o, _ in trees]], [[n.tobytes() for _, n in trees]]]
            kept = [pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block[name]) for name in keep]
            yield pa.record_batch([*(pa.array(x) for x in row), *kept], ["vectors", "orders", "nodes", *keep])


def _blocks(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray):
    """For every block its row, its vectors cut into parts, and each part's order and nearest entries."""
    parts, _, width = codebooks.shape
    for batch in batches:
        for i in range(batch.num_rows):
            vectors = np.frombuffer(batch["vectors"][i].as_py(), np.int64).reshape(-1, parts, width)
            orders = [np.frombuffer(o, np.int32) for o in batch["orders"][i].as_py()]
            nodes = [np.frombuffer(n, NODE) for n in batch["nodes"][i].as_py()]
            yield batch.slice(i, 1), vectors, orders, [
                nearest_entries(vectors[order, p], nodes[p], codebooks[p]) for p, order in enumerate(orders)
            ]


def _sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number and sum of the parts nearest to each entry, over all blocks of a task."""
    parts, size, width = codebooks.shape
    total = np.zeros((parts, size, width + 1), np.int64)
    for _, vectors, orders, nearest in _blocks(batches, codebooks):
        for p, (starts, ends, best) in enumerate(nearest):
            summed = np.zeros((len(vectors) + 1, width + 1), np.int64)
            np.cumsum(vectors[orders[p], p], axis=0, out=summed[1:, 1:])
            summed[:, 0] = np.arange(len(summed))
            np.add.at(total[p], best, summed[ends] - summed[starts])
    part, entry = np.nonzero(total[:, :, 0])
    columns = [part, entry, *total[part, entry].T]
    yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "n", *(f"s{i}" for i in range(width))])


def _codes(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, keep: list[str]) -> Iterator[pa.RecordBatch]:
    """Each vector's entries and squared distance from them."""
    parts = len(codebooks)
    for row, vectors, orders, nearest in _blocks(batches, codebooks):
        codes = np.empty((len(vectors), parts), np.int32)
        for p, (starts, ends, best) in enumerate(nearest):
            codes[orders[p], p] = np.repeat(best, ends - starts)
        error = ((vectors - codebooks[np.arange(parts), codes]) ** 2).sum(axis=(1, 2))
        listed = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, parts), pa.int32()), pa.array(codes.ravel()))
        yield pa.record_batch([*(row[name].flatten() for name in keep), listed, pa.array(error)], [*keep, "codes", "error"])


def compress(vectors: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4, keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Learn a codebook for each of ``parts`` equal parts of the vectors and encode all of them.

    ``vectors`` needs ``vec_id`` and ``vector``, an array of whole numbers under 2**27.  The
    codebooks start as the parts of the ``size`` smallest ids (all, if there are fewer); each
    round replaces an entry by the mean, rounded down, of the parts nearest to it.  An entry
    that is nearest to none stays.

    Returns ``vec_id``, the columns of ``keep``, ``codes`` (one entry number for each part) and
    ``error`` (squared distance from the encoded vector), and the codebooks as an array of parts,
    entries and components.  Repeated rows count as often as they occur.  Null or empty
    vectors, those with a null component, and those not as long as the one of the smallest id
    take no part.
    """
    staging = Staging(vectors.sparkSession, "codes")
    names = ["vec_id", *keep]
    rows = vectors.where("size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)").select(*names, F.col("vector").cast("array<long>"))
    first = rows.select("vec_id", "vector").orderBy("vec_id", "vector").limit(size).toArrow()["vector"].to_pylist()
    length = len(first[0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    codebooks = np.array([v for v in first if len(v) == length], np.int64).reshape(-1, parts, length // parts).transpose(1, 0, 2)
    kinds = {name: rows.schema[name].dataType.simpleString() for name in names}
    listed = ", ".join(f"`{name}` array<{kind}>" for name, kind in kinds.items())
    trees = staging.write(rows.where(F.size("vector") == length).mapInArrow(
        lambda batches: _plant(batches, parts, names), f"vectors binary, orders array<binary>, nodes array<binary>, {listed}"
    ))
    sums = [f"s{i}" for i in range(length // parts)]
    for _ in range(rounds):
        found = trees.mapInArrow(lambda batches, c=codebooks: _sums(batches, c), ", ".join(f"{name} long" for name in ("part", "entry", "n", *sums)))
        # One row for each entry in use reaches the driver.
        new = found.groupBy("part", "entry").agg(*(F.sum(name).alias(name) for name in ("n", *sums))).toArrow()
        codebooks = codebooks.copy()
        means = np.stack([new[name].to_numpy() // new["n"].to_numpy() for name in sums], axis=1)
        codebooks[new["part"].to_numpy(), new["entry"].to_numpy()] = means
    schema = ", ".join(f"`{name}` {kind}" for name, kind in kinds.items())
    codes = staging.write(trees.mapInArrow(lambda batches: _codes(batches, codebooks, names), f"{schema}, codes array<int>, error long"))
    staging.drop(codes)
    return codes, codebooks
