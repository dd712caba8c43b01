"""Market baskets of vendors and the counts mining starts from.

A basket is the set of distinct items (vendors) one unit paid on one day.
Baskets are kept both as arrays and in long form (one row per basket and
item); the long form is what the level-wise miner joins on, so no step ever
needs a basket-by-item matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def baskets(df: DataFrame, keys=("day", "unit"), item: str = "vendor_clean", amount: str | None = None) -> DataFrame:
    """One row per basket key with its distinct items sorted by code point, and the sum of ``amount`` if named."""
    items = F.array_sort(F.collect_set(item)).alias("items")
    return df.groupBy(*keys).agg(items, *([F.sum(amount).alias(amount)] if amount else []))


def basket_items(b: DataFrame, keys=("day", "unit")) -> DataFrame:
    """Long form: one row per (basket, item)."""
    return b.select(*keys, F.explode("items").alias("item"))


def basket_stats(b: DataFrame) -> DataFrame:
    """Number of baskets and of distinct items across them."""
    n = b.agg(F.count(F.lit(1))).scalar()
    items = b.select(F.explode("items").alias("item")).agg(F.countDistinct("item")).scalar()
    return b.sparkSession.range(1).select(n.alias("baskets"), items.alias("items"))


def item_frequency(b: DataFrame, k: int | None = 10) -> DataFrame:
    """Items by the number of baskets holding them, ranked, ties by item."""
    counts = b.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    order = [F.col("baskets").desc(), F.col("item").asc()]
    top = counts.orderBy(*order).limit(k) if k else counts
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "item", "baskets")


def cooccurrence(b: DataFrame, k: int = 10) -> DataFrame:
    """Shared-basket counts among the k most frequent items, full k × k grid.

    Baskets are cut down to the top items before pairs are formed, so each
    basket yields at most k² pairs whatever its size.
    """
    top = [r["item"] for r in item_frequency(b, k).select("item").collect()]
    spark = b.sparkSession
    if not top:
        return spark.createDataFrame([], "item_a string, item_b string, baskets bigint")
    chosen = F.array(*[F.lit(t) for t in top])
    kept = b.select(F.array_intersect("items", chosen).alias("i")).where(F.size("i") > 0)
    pairs = kept.select(F.explode("i").alias("item_a"), "i").select("item_a", F.explode("i").alias("item_b"))
    counts = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))
    grid = spark.createDataFrame([(a, c) for a in top for c in top], "item_a string, item_b string")
    return (
        grid.join(counts, ["item_a", "item_b"], "left")
        .select("item_a", "item_b", F.coalesce(F.col("baskets"), F.lit(0)).cast("bigint").alias("baskets"))
        .orderBy("item_a", "item_b")
    )
