"""A corpus in an order that mixes its sources to target weights.

The order is a proportionate-fair schedule.  A part that is due a share w of its group's places
has its row j released at place floor(j / w), with its deadline at ceil((j + 1) / w), and rows
go in the order of their deadlines.  Between two parts that order has a closed form, and every
row keeps its window.  So the two sources or groups of least weight are joined into one group
until a single one is left, as in Huffman's code, and each group interleaves its two parts.  A
row finds its position from its place in its source alone, however long the corpus is.

At each step a part is less than a row from its share, and no inner group holds more than two
thirds of the one above it, so a source is always less than three rows, and with that less than
a block, from its exact share.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridewell.llm.staging import Staging

#: Weights are whole numbers that add up to about this; products of two stay within 64 bits.
UNITS = 1 << 30
ROWS_PER_BUCKET = 50_000
#: Part of the mix for sources without a weight, unless they are given one.
LEAST_SHARE = 0.001
STEP = pa.struct([("part", pa.int64()), ("whole", pa.int64()), ("first", pa.int64())])


def tempered_weights(docs: DataFrame, power: float = 0.5) -> dict[str | None, float]:
    """Weights in proportion to a power of each source's number of rows, which lifts small sources."""
    counts = docs.groupBy(F.col("source").cast("string").alias("source")).count().toArrow()
    return {name: n**power for name, n in zip(counts["source"].to_pylist(), counts["count"].to_pylist(), strict=True)}


def whole_weights(weights: list[float]) -> list[int]:
    total = sum(weights)
    return [max(1, round(weight / total * UNITS)) for weight in weights]


def steps(weights: list[int]) -> list[list[tuple[int, int, int]]]:
    """For each weight the groups that hold it, from the smallest to the whole.

    A step has the weight of the part, that of its group, and 1 if the part is the group's first.
    """
    heap = [(weight, i) for i, weight in enumerate(weights)]
    heapq.heapify(heap)
    above: dict[int, tuple[tuple[int, int, int], int]] = {}
    for group in range(len(weights), 2 * len(weights) - 1):
        (small, a), (large, b) = heapq.heappop(heap), heapq.heappop(heap)
        above[a], above[b] = ((small, small + large, 0), group), ((large, small + large, 1), group)
        heapq.heappush(heap, (small + large, group))
    found = []
    for node in range(len(weights)):
        path = []
        while node in above:
            step, node = above[node]
            path.append(step)
        found.append(path)
    return found


def position(place: str, path: str) -> Column:
    """Where the row at ``place`` of its source comes in the mix.

    In each group it stands behind all earlier rows of its own part and those rows of the other
    part that have an earlier deadline; of equal deadlines the first part's goes first.  The
    order repeats after ``part`` rows.
    """
    deadline = "((at % s.part + 1) * s.whole + s.part - 1) div s.part"
    return F.expr(
        f"aggregate({path}, {place}, (at, s) -> "
        f"(at div s.part) * s.whole + at % s.part + ({deadline} - s.first) * (s.whole - s.part) div s.whole)"
    )


def mix(docs: DataFrame, weights: dict[str | None, float], other: float = 0.0, block_rows: int = 8, seed: int = 0) -> DataFrame:
    """Order ``docs`` so that its sources alternate by ``weights``, every row once.

    ``weights`` holds values of ``source`` (None for null) with positive weights; rows of all
    other sources, if there are any, share the weight ``other``, or a thousandth of the mix if
    that is 0.  Within a source the order is a reproducible shuffle.  Returns the rows sorted by
    ``mix_slot``, which counts blocks of ``block_rows`` positions, and ``mix_row``, the position in
    the block.  ``mix_release`` and ``mix_deadline`` bound the slots in which the source's exact
    share is within three rows of the row's place.  Columns of these names are replaced.  Once a
    source is used up its positions stay empty, and the others go on in their proportions.
    """
    if any(weight <= 0 for weight in weights.values()) or other < 0:
        raise ValueError("weights must be positive")
    staging = Staging(docs.sparkSession, "mixing")

    def table(**columns: pa.Array) -> DataFrame:
        return staging.write(docs.sparkSession.createDataFrame(pa.table(columns)))

    # Equal weights are told apart by number, so that numbers must not depend on the order of the dict.
    weights = dict(sorted(weights.items(), key=lambda item: (item[0] is not None, item[0] or "")))
    names = table(name=pa.array(weights, pa.string()), group=pa.array(range(len(weights)), pa.int64()))
    of_source = F.col("source").cast("string").eqNullSafe(F.col("name"))
    n_rows, n_other = docs.select("source").join(names, of_source, "left").agg(F.count("*"), F.count_if(F.col("group").isNull())).first()
    shares = list(weights.values())
    if n_other or not shares:
        shares.append(other or sum(shares) * LEAST_SHARE / (1 - LEAST_SHARE) or 1.0)
    units = whole_weights(shares)
    groups = table(group=pa.array(range(len(units)), pa.int64()), units=pa.array(units, pa.int64()), path=pa.array(steps(units), pa.list_(STEP)))

    rows = docs.select(F.struct("*").alias("row"), F.col("source"), F.xxhash64(F.lit(seed), *docs.columns).alias("draw"))
    bits = max((n_rows // ROWS_PER_BUCKET).bit_length(), 1)
    rows = rows.join(names, of_source, "left").select(
        "row", "draw", F.coalesce("group", F.lit(len(weights))).alias("group"), F.shiftright("draw", 64 - bits).alias("bucket")
    )
    before = Window.partitionBy("group").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("group", "bucket").agg(F.count("draw").alias("n")).select("group", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = Window.partitionBy("group", "bucket").orderBy("draw")
    placed = rows.withColumn("nth", F.row_number().over(own) - 1).join(starts.join(groups, "group"), ["group", "bucket"])

    placed = placed.select("row", "units", "path", (F.col("start") + F.col("nth")).alias("place"))
    at, slots_a_row = F.col("at"), F.lit(float(sum(units))) / F.col("units") / block_rows
    timed = placed.select("row", "units", "place", position("place", "path").alias("at")).select(
        "row",
        F.floor(at / block_rows).alias("mix_slot"),
        (at % block_rows).cast("int").alias("mix_row"),
        F.floor(F.greatest(F.col("place") - 3, F.lit(0)) * slots_a_row).alias("mix_release"),
        F.ceil((F.col("place") + 3) * slots_a_row).alias("mix_deadline"),
    )
    added = ["mix_slot", "mix_row", "mix_release", "mix_deadline"]
    kept: list[Column] = [F.col("row").getField(name).alias(name) for name in docs.columns if name not in added]
    return timed.repartitionByRange("mix_slot", "mix_row").sortWithinPartitions("mix_slot", "mix_row").select(*kept, *added)
