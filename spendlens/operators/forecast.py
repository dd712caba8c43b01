"""Daily spend that each unit can expect in a coming month.

A unit's forecast is its level times the shape of the week.  The level is the mean of
its daily spend over the last four and over the last thirteen weeks: the first follows
a unit that changed, the second is steadier.  The shape, how much more or less than on
an average day is paid on each weekday, is taken over all units, as a single unit has
too few payments to tell.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.config import materialize

RECENT, WINDOW = 28, 91


def spend_forecast(ledger: DataFrame, month: date) -> DataFrame:
    """unit, day, forecast: one row per day of ``month`` and unit that was paid for before it.

    ``month`` is its first day.  Later payments change nothing.  Days without payments count as
    0; a ledger that begins within the last thirteen weeks counts from its first day.  A
    unit without payments in that time gets 0.
    """
    spark, start = ledger.sparkSession, F.lit(month)
    # One row per unit and day, at most thirteen weeks of them, and a row for all that is older.
    recent_day = F.when(F.col("day") >= F.date_sub(start, WINDOW), F.col("day"))
    daily = materialize(
        ledger.where(F.col("day") < start).groupBy("unit", recent_day.alias("day"))
        .agg(F.sum("amount").cast("double").alias("total")), "daily-spend")
    first = F.coalesce(daily.agg(F.min(F.coalesce("day", F.date_sub(start, WINDOW)))).scalar(), F.date_sub(start, 1))
    calendar = spark.range(1).select(F.explode(F.sequence(first, F.date_sub(start, 1))).alias("day"))
    week = (
        calendar.join(daily.groupBy("day").agg(F.sum("total").alias("total")), "day", "left")
        .groupBy(F.weekday("day").alias("weekday")).agg(F.avg(F.coalesce("total", F.lit(0.0))).alias("mean"))
    )
    shape = week.select("weekday", F.try_divide("mean", week.agg(F.avg("mean")).scalar()).alias("shape"))
    length = F.datediff(start, first)

    def level(days):
        paid = F.sum(F.when(F.col("day") >= F.date_sub(start, days), F.col("total")))
        return F.coalesce(paid, F.lit(0.0)) / F.least(length, F.lit(days))

    units = daily.groupBy("unit").agg(((level(RECENT) + level(WINDOW)) / 2).alias("level"))
    days = units.select("unit", "level", F.explode(F.sequence(start, F.last_day(start))).alias("day"))
    return days.withColumn("weekday", F.weekday("day")).join(F.broadcast(shape), "weekday", "left").select(  # seven rows
        "unit", "day", (F.col("level") * F.coalesce("shape", F.lit(1.0))).alias("forecast"))
