"""Which vendors units pay before which others: frequent ordered patterns.

A sequence is a unit's week: its days in order, each with the vendors paid.  A
pattern grows by one vendor a level.  For every sequence and pattern only the
earliest day on which the pattern is complete matters; whatever can follow, follows
that day.  So a level is the last one's occurrences, joined with the sequence's later
payments.  Each level is stored, and there are at most as many as a week has days.

The days on which a week's vendor was paid are the bits of one number, Monday the
lowest.  The earliest day after another is then found within a row, so occurrences are
never grouped and a task's memory does not grow with their number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.config import materialize
from spendlens.operators.itemsets import min_count

SEQUENCE = ["unit", "week"]


def unit_weeks(ledger: DataFrame) -> DataFrame:
    """unit, week, day, vendor: each distinct payment day of a vendor, under its unit's week from Monday."""
    return ledger.select("unit", F.trunc("day", "week").alias("week"), "day", F.col("vendor_clean").alias("vendor")).distinct()


def _earliest(days: Column) -> Column:
    return days.bitwiseAND(-days)


def continued(found: DataFrame, steps: DataFrame) -> DataFrame:
    """Every occurrence (unit, week, vendors, done) with each vendor paid after it, done on the earliest such day."""
    later = F.col("days").bitwiseAND(F.col("done") * -2)
    # Both sides grow with the ledger, so neither is broadcast.
    return found.join(steps.hint("merge"), SEQUENCE).where(later != 0).select(
        *SEQUENCE, F.concat("vendors", F.array("vendor")).alias("vendors"), _earliest(later).alias("done"))


def frequent_sequences(steps: DataFrame, min_support: float = 0.05) -> DataFrame:
    """vendors, sequences, support of every pattern of two or more that enough sequences hold.

    ``steps`` has the columns of :func:`unit_weeks`.  Within one day vendors have no order.
    """
    paid = F.call_function("shiftleft", F.lit(1), F.weekday("day"))
    steps = materialize(steps.groupBy(*SEQUENCE, "vendor").agg(F.bit_or(paid).alias("days")), "unit-weeks")
    n = steps.select(*SEQUENCE).distinct().count()
    least = min_count(min_support, n)

    def frequent(found: DataFrame) -> DataFrame:
        # A sequence holds a pattern once, so rows count sequences.
        return found.groupBy("vendors").agg(F.count(F.lit(1)).alias("sequences")).where(F.col("sequences") >= least)

    def kept(found: DataFrame) -> tuple[DataFrame, DataFrame]:
        found = materialize(found, "occurrences")
        patterns = materialize(frequent(found), "patterns")
        return found.join(patterns, "vendors", "left_semi"), patterns

    first = steps.select(*SEQUENCE, F.array("vendor").alias("vendors"), _earliest(F.col("days")).alias("done"))
    found, patterns = kept(first)
    # Only vendors that are frequent by themselves can continue a pattern.
    steps = materialize(steps.join(patterns.select(F.col("vendors")[0].alias("vendor")), "vendor", "left_semi"), "frequent-steps")
    levels = []
    while not patterns.isEmpty():
        found, patterns = kept(continued(found, steps))
        levels.append(patterns)
    if not levels:
        levels = [patterns]
    return reduce(DataFrame.unionByName, levels).select("vendors", "sequences", (F.col("sequences") / F.lit(max(n, 1))).alias("support"))
