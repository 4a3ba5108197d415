"""Exact search for the vectors with the highest inner products.

Vectors are dealt into shards, each with a KD-tree of median splits and tight boxes.  A
query opens the boxes with the highest possible product first and stops when none can beat
its k-th best.  It visits one shard ahead of the others, so that all of them start from
the k-th score found there.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridewell.llm.staging import Staging

LEAF = 128
#: Most vectors of a shard and queries of a block: what one task holds at a time.
MOST_ROWS = 1 << 16
#: Shards that even a small table is dealt into.
SPREAD = 16


class Tree:
    """A KD-tree over integer points; boxes are stored row by row, leaves as ranges of the sorted points."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        order = np.arange(len(points))
        self.spans: list[tuple[int, int]] = []
        self.children: dict[int, tuple[int, int]] = {}
        lows, highs, open_ = [], [], [(0, len(points), -1)]
        while open_:
            start, end, parent = open_.pop()
            node, own = len(self.spans), points[order[start:end]]
            if parent >= 0:
                self.children[parent] = (*self.children.get(parent, ()), node)
            low, high = own.min(axis=0), own.max(axis=0)
            self.spans.append((start, end))
            lows.append(low)
            highs.append(high)
            if end - start > LEAF:
                half = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(own[:, np.argmax(high - low)], half)]
                open_ += [(start, start + half, node), (start + half, end, node)]
        self.points, self.ids = points[order], ids[order]
        self.lows, self.highs = np.array(lows), np.array(highs)

    def search(self, query: np.ndarray, own_id: int, k: int, least: float, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best points that score ``least`` or more; equal scores go to smaller ids."""
        ids, scores = self.ids[:0], self.points[:0, 0]
        boxes = [(-bounds[0], 0)]
        while boxes and -boxes[0][0] >= least:
            node = heapq.heappop(boxes)[1]
            if node in self.children:
                for child in self.children[node]:
                    if bounds[child] >= least:
                        heapq.heappush(boxes, (-bounds[child], child))
                continue
            start, end = self.spans[node]
            found = self.points[start:end] @ query
            good = (found >= least) & (self.ids[start:end] != own_id)
            if good.any():
                ids, scores = np.append(ids, self.ids[start:end][good]), np.append(scores, found[good])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    least = max(least, scores[-1])
        return ids, scores


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def _upto(n: int) -> Column:
    return F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>")


def _search_cell(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The best vectors of one shard for one block of queries."""
    found = []
    if vectors.num_rows and queries.num_rows:
        points, wanted = _matrix(vectors["vector"]), _matrix(queries["vector"])
        # Sums under 2**53 are exact as floats, whose products are much faster.
        if float(np.abs(points).max()) * float(np.abs(wanted).max()) * points.shape[1] < 2**53:
            points, wanted = points.astype(float), wanted.astype(float)
        tree = Tree(points, vectors["vec_id"].to_numpy())
        leasts = queries["least"].to_numpy()
        for start in range(0, len(wanted), 512):
            part = wanted[start : start + 512]
            bounds = np.maximum(part, 0) @ tree.highs.T + np.minimum(part, 0) @ tree.lows.T
            for i, query_id in enumerate(queries["vec_id"].to_pylist()[start : start + 512]):
                least = leasts[start + i]
                ids, scores = tree.search(part[i], query_id, k, -np.inf if np.isnan(least) else least, bounds[i])
                found.append((np.full(len(ids), query_id), ids, scores.astype(np.int64)))
    columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3)]
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each row of ``vectors`` chosen by ``is_query``, the ``k`` other rows with the highest inner product.

    ``vectors`` needs a whole-number ``vec_id`` and ``vector``, an array of whole numbers; other
    columns are ignored.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller vec_id.  Rows with a null id, vector or component and empty vectors take no
    part, vectors only meet those of their own length, and rows that repeat a vec_id count once.
    The result is read from its own table in the shared folder; the tables behind it are removed.
    """
    whole = F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.withColumn("asked", F.coalesce(is_query, F.lit(False))).where(whole & F.col("vec_id").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"), "asked").dropDuplicates(["vec_id"])
    staging = Staging(vectors.sparkSession, "nearest")
    rows = staging.write(rows.withColumn("size", F.size("vector")))
    total, asked = rows.agg(F.count("vec_id"), F.count_if("asked")).first()
    shards = max(SPREAD, -(-total // MOST_ROWS))
    blocks = max(1, -(-asked // MOST_ROWS))
    home, block = F.pmod(F.xxhash64("vec_id"), F.lit(shards)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))
    cell = ["size", "shard", "block"]

    def search(queries: DataFrame) -> DataFrame:
        queries = queries.toDF("vec_id", "vector", "size", "shard", "block", "least")
        dealt = rows.select("vec_id", "vector", "size", home.alias("shard"), F.explode(_upto(blocks)).alias("block"))
        return dealt.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInArrow(
            lambda left, right: _search_cell(left, right, k), "query_id long, vec_id long, score long"
        )

    queries = rows.where("asked").select("vec_id", "vector", "size", home.alias("home"), block.alias("block"))
    first = staging.write(search(queries.select("vec_id", "vector", "size", F.col("home").alias("shard"), "block", F.lit(float("nan")).alias("least"))))
    least = first.groupBy("query_id").agg(F.when(F.count("score") >= k, F.min("score").cast("double")).alias("found"))
    others = F.array_remove(_upto(shards), F.col("home"))
    rest = (
        queries.join(least, F.col("vec_id") == F.col("query_id"), "left")
        .select("vec_id", "vector", "size", F.explode(others).alias("shard"), "block", F.coalesce("found", F.lit(float("nan"))).alias("least"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = first.union(search(rest)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    result = staging.write(found.select("query_id", "rank", "vec_id", "score"))
    staging.drop(result)
    return result


def whole_components(embeddings: DataFrame, scale: int = 1024, keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn each component x of ``embedding`` into floor(``scale`` * x), leaving out vectors with null or non-finite ones.

    Returns ``vec_id``, ``vector`` and the columns of ``keep``.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select("vec_id", scaled.alias("vector"), *keep)
