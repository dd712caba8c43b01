"""Distributed ranking: each row's 1-based position in sort order.

``Window.orderBy`` without a partition, or partitioned by a hot key, pulls
a whole group into one task.  Here rows are range-partitioned on
``(group keys, value, tie-breaker)`` instead, so a group or even a single
repeated value that holds a third of the data is spread over many tasks.
Within each sorted partition ``monotonically_increasing_id`` numbers the rows
in order (its high bits are the partition index, its low 33 bits the row
number), and a small table with one row per (partition, group) supplies
each group's offset.  No row ever passes through the driver.

The numbered rows are checkpointed (written to the session's shared
checkpoint folder) before they are used twice: Spark seeds the range
partitioner's sampling with the RDD id, so two independent evaluations
could choose different boundaries.  The checkpoint fixes one arrangement
and cuts the lineage, so a lost executor cannot change it either.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import work_dir

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def with_positions(
    df: DataFrame,
    value,
    by=(),
    position: str = "position",
    count: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``position`` (1..n within each ``by`` group, ascending ``value``).

    ``value`` is a column name or a list of them, compared in order; negate
    a numeric column beforehand to rank it descending.

    Tied values take distinct consecutive positions.  With ``count`` set, the
    group's size n is added too.  The tie-breaker is derived from the input
    row order, so a recomputed task after an executor loss yields the same
    arrangement.
    """
    by = list(by)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("__tb", F.monotonically_increasing_id())
    values = [value] if isinstance(value, str) else list(value)
    order = [*by, *values, "__tb"]
    ranked = (
        keyed.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("__id", F.monotonically_increasing_id())
        .withColumn("__pid", F.shiftright(F.col("__id"), _LOCAL_BITS))
        .withColumn("__local", F.col("__id").bitwiseAND(F.lit(_LOCAL_MASK)))
        .drop("__id")
    )
    work_dir(spark)
    ranked = ranked.checkpoint(eager=True)
    pieces = ranked.groupBy("__pid", *by).agg(
        F.min("__local").alias("__first"), F.count(F.lit(1)).alias("__cnt")
    )
    w = Window.partitionBy(*by).orderBy("__pid") if by else Window.orderBy("__pid")
    pieces = pieces.withColumn(
        "__offset",
        F.coalesce(F.sum("__cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    if count:
        wg = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
        pieces = pieces.withColumn(count, F.sum("__cnt").over(wg))
    keep = ["__pid", *by, "__first", "__offset"] + ([count] if count else [])
    pieces = pieces.select(*keep)
    if not by:
        # One row per partition: its size is bounded by the partition count.
        pieces = F.broadcast(pieces)
    joined = ranked.join(pieces, ["__pid", *by], "inner")
    return joined.withColumn(
        position, F.col("__offset") + F.col("__local") - F.col("__first") + 1
    ).drop("__tb", "__pid", "__local", "__first", "__offset")


def rank_counts(counts: DataFrame, value: str, by=(), width: float = 1000.0, places=None) -> DataFrame:
    """Add ``before``, the rows below each value in its group, and ``n``, the group's size.

    ``counts`` holds one row per group and distinct value, with its number of
    rows in ``c``.  Values are summed up within slices of ``width``, then over
    the slices of a group, so no task gets all values of a large group.

    ``places`` lists the positions (1..n, as expressions over ``n``) that the
    caller asks for; slices without any of them are then left out unsorted.
    """
    by = list(by)
    # A slice that is never null needs no filter, so both readers below share one shuffle of the counts.
    sliced = counts.withColumn("__slice", F.coalesce(F.floor(F.col(value) / F.lit(width)), F.lit(0)))
    earlier = (Window.unboundedPreceding, -1)
    group = Window.partitionBy(*by)
    slices = sliced.groupBy(*by, "__slice").agg(F.sum("c").alias("__rows"))
    slices = slices.select(
        *by, "__slice", "__rows",
        F.coalesce(F.sum("__rows").over(group.orderBy("__slice").rowsBetween(*earlier)), F.lit(0)).alias("__lower"),
        F.sum("__rows").over(group).alias("n"),
    )
    if places:
        within = [(F.col("__lower") < p) & (p <= F.col("__lower") + F.col("__rows")) for p in places]
        slices = slices.where(reduce(Column.__or__, within))
    inside = F.sum("c").over(Window.partitionBy(*by, "__slice").orderBy(value).rowsBetween(*earlier))
    ranked = sliced.join(slices.drop("__rows"), [*by, "__slice"]).withColumn("__inside", F.coalesce(inside, F.lit(0)))
    return ranked.withColumn("before", F.col("__lower") + F.col("__inside")).drop("__slice", "__lower", "__inside")
