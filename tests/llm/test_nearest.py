"""Top inner products against scoring every pair."""

import math
import os
import random
from urllib.parse import urlparse

from pyspark.sql import functions as F

from ridewell.llm.nearest import top_products, whole_components


def brute_force(rows, every, k):
    points = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and i is not None}
    found = set()
    for q, a in points.items():
        if q % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in points.items() if i != q and len(a) == len(b))
            found |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])}
    return found


def search(spark, rows, every, k=10):
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, score int")
    return top_products(whole_components(table), F.col("vec_id") % every == 0, k)


def test_equals_scoring_every_pair(spark):
    rng = random.Random(4)
    rows = [(i, [rng.randint(-2048, 2048) / 2048 for _ in range(6)]) for i in range(3000)]
    rows += [(i, [0.5] * 6) for i in range(3000, 3400)] + [(9000, [0.0] * 6), (9100, None), (9200, [1.0, None]), (9300, [float("nan")] * 6)]
    rows += [(9400, [float("inf")] * 6), (9500, []), (9600, [1.0, 2.0]), (9601, [2.0, -1.0]), (9700, [3e7] * 6), (None, [1.0] * 6)]
    got = search(spark, rows, 100).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == brute_force(rows, 100, 10)


def test_repeated_rows_few_rows_and_empty_table(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0])]
    assert [tuple(r) for r in search(spark, rows, 2).collect()] == [(0, 1, 1, 1024 * 1024)]
    assert search(spark, [], 2).count() == 0


def test_only_the_result_stays_in_the_shared_folder(spark):
    found = search(spark, [(i, [float(i), 1.0]) for i in range(9)], 2, k=3)
    tables = {os.path.dirname(urlparse(f).path) for f in found.inputFiles()}
    assert len(tables) == 1
    table = tables.pop()
    assert os.listdir(os.path.dirname(table)) == [os.path.basename(table)]
