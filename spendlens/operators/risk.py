"""Wastage-risk index and related reports.

The index is ``W(d) = E(d) / mean daily spend of d's month × 100``: a relative
measure of how heavy a day's spend is against its month, not a measured
weight.  The mean covers days that have payments, not calendar days.

Every window here runs over a daily (or per-unit daily) table, partitioned by
month, so window sizes are bounded by the calendar whatever the ledger size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.formatting import fixed, inr_label
from spendlens.operators.ledger import month_label
from spendlens.operators.spend import daily_totals


def wastage_index(daily: DataFrame, baseline: float = 100.0) -> DataFrame:
    """Per day: the month's mean daily total, the index and a high-risk flag.

    ``high_risk`` compares exactly in decimal: total × days-in-month with
    payments > sum of the month's totals.
    """
    w = Window.partitionBy(F.trunc("day", "month"))
    month_sum = F.sum("total").over(w)
    month_days = F.count(F.lit(1)).over(w)
    mean = month_sum.cast("double") / month_days
    out = daily.select(
        "day",
        month_label(F.col("day")).alias("month_label"),
        "total",
        mean.alias("month_mean"),
        (F.col("total") * month_days > month_sum).alias("__above"),
    )
    return out.select(
        "day",
        "month_label",
        "total",
        "month_mean",
        F.when(F.col("month_mean") != 0, F.col("total").cast("double") / F.col("month_mean") * baseline).alias("index"),
        F.coalesce(F.col("__above") & F.col("month_mean").isNotNull(), F.lit(False)).alias("high_risk"),
    ).orderBy("day")


def high_risk_days(index: DataFrame) -> DataFrame:
    return index.where(F.col("high_risk")).drop("high_risk")


def top_risk_days(index: DataFrame, k: int = 20) -> DataFrame:
    """The k high-risk days with the largest index across all months."""
    order = [F.col("index").desc(), F.col("day").asc()]
    top = high_risk_days(index).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "day", "month_label", "total", "index",
    )


def risk_report(top: DataFrame) -> DataFrame:
    """Top risk days as display text: ISO date, month, rupee label, index to 0.1."""
    return top.select(
        "rank",
        F.date_format("day", "yyyy-MM-dd").alias("date"),
        F.col("month_label").alias("month"),
        inr_label(F.col("total")).alias("expenditure"),
        fixed(F.col("index"), 1).alias("risk_index"),
    ).orderBy("rank")


def unit_risk_profile(ledger: DataFrame, unit: str = "unit") -> DataFrame:
    """Mean (day, unit) cell per month and unit against the mean of all cells × 100.

    A zero overall mean is replaced by 1, so the index never divides by zero.
    """
    # Means are exact decimal sums divided by counts, so they do not depend
    # on the order in which partial sums are combined.
    cells = ledger.groupBy("day", unit).agg(F.sum("amount").alias("cell"))
    overall = cells.agg((F.sum("cell").cast("double") / F.count(F.lit(1))).alias("o")).scalar()
    overall = F.when(overall == 0, F.lit(1.0)).otherwise(overall)
    per = cells.groupBy(F.trunc("day", "month").alias("month"), unit).agg(
        (F.sum("cell").cast("double") / F.count(F.lit(1))).alias("mean_cell")
    )
    return per.select(
        "month",
        month_label(F.col("month")).alias("month_label"),
        unit,
        "mean_cell",
        (F.col("mean_cell") / overall * 100.0).alias("index"),
    ).orderBy("month", unit)


def wastage_calendar(index: DataFrame) -> DataFrame:
    """The index on a full Monday-to-Sunday grid covering every date of the span.

    The grid comes from ``sequence`` over the span's bounds, so its size is
    the number of calendar days, independent of the number of payments.
    """
    bounds = index.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    grid = bounds.select(
        F.explode(
            F.sequence(
                F.date_sub(F.col("lo"), F.weekday(F.col("lo"))),
                F.date_add(F.col("hi"), 6 - F.weekday(F.col("hi"))),
            )
        ).alias("day")
    )
    return (
        grid.join(index.select("day", "index"), "day", "left")
        .select(
            "day",
            F.date_sub(F.col("day"), F.weekday(F.col("day"))).alias("week_start"),
            (F.weekday(F.col("day")) + 1).cast("int").alias("weekday"),
            "index",
        )
        .orderBy("day")
    )


def monthly_wastage_summary(index: DataFrame) -> DataFrame:
    """Per month: days with payments, spend, high-risk days, peak index and its day."""
    peak_key = F.struct(
        F.when(F.col("index").isNull(), F.lit(float("inf"))).otherwise(-F.col("index")),
        F.col("day"),
    )
    out = index.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("total").cast("decimal(28,2)").alias("total"),
        F.count_if(F.col("high_risk")).alias("high_risk_days"),
        F.max("index").alias("peak_index"),
        F.min_by("day", peak_key).alias("__peak_day"),
    )
    return out.select(
        "month",
        month_label(F.col("month")).alias("month_label"),
        "days",
        "total",
        "high_risk_days",
        "peak_index",
        F.when(F.col("peak_index").isNotNull(), F.col("__peak_day")).alias("peak_day"),
    ).orderBy("month")


def zscore_outliers(df: DataFrame, col: str = "amount", sigma: float = 3.0, keep=("day", "vendor_clean", "unit")) -> DataFrame:
    """Rows whose value lies more than ``sigma`` sample deviations from the mean."""
    x = F.col(col).cast("double")
    mean = df.agg(F.avg(x)).scalar()
    sd = df.agg(F.stddev_samp(x)).scalar()
    z = (x - mean) / sd
    return (
        df.select(*keep, col, F.when(sd > 0, z).alias("z"))
        .where(F.abs(F.col("z")) > sigma)
    )


def spend_by_period(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Daily spend within each named calendar period.

    Periods are inclusive date ranges; a null end means the period is open.
    The range join streams the daily table past the period list, a short
    calendar; results are then joined
    back to all periods by key so empty periods keep a row.
    """
    overall = daily.agg(F.sum("total").cast("double") / F.count(F.lit(1))).scalar()
    p = periods.select("period_id", "start_date", "end_date")
    cond = (F.col("day") >= F.col("start_date")) & (
        F.col("end_date").isNull() | (F.col("day") <= F.col("end_date"))
    )
    hits = (
        daily.join(p, cond, "inner")
        .groupBy("period_id")
        .agg(F.count(F.lit(1)).alias("days"), F.sum("total").cast("decimal(28,2)").alias("total"))
    )
    out = periods.select("period_id", "period_name", "kind").join(hits, "period_id", "left")
    mean_daily = F.try_divide(F.col("total"), F.col("days")).cast("double")
    return out.select(
        "period_id",
        "period_name",
        "kind",
        F.coalesce(F.col("days"), F.lit(0)).cast("bigint").alias("days"),
        "total",
        mean_daily.alias("mean_daily"),
        (mean_daily / overall * 100.0).alias("index"),
    ).orderBy("period_id")


__all__ = [
    "daily_totals", "wastage_index", "high_risk_days", "top_risk_days", "risk_report",
    "unit_risk_profile", "wastage_calendar", "monthly_wastage_summary", "zscore_outliers",
    "spend_by_period",
]


def vendor_days(ledger: DataFrame) -> DataFrame:
    """Spend and payments of every vendor and day."""
    return ledger.groupBy("day", "vendor_clean").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("payments"))


def risk_day_drivers(paid: DataFrame, high_days: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` vendors paid most on each high-risk day, with their share of the day's spend.

    ``paid`` has the columns of :func:`vendor_days`.
    """
    order = Window.partitionBy("day").orderBy(F.col("total").desc(), "vendor_clean")
    whole = F.sum("total").over(Window.partitionBy("day"))
    return (
        paid.join(high_days.select("day"), "day", "left_semi")
        .withColumns({"rank": F.row_number().over(order), "share": F.col("total").cast("double") / whole.cast("double")})
        .where(F.col("rank") <= k)
        .select("day", "rank", "vendor_clean", F.col("total").cast("decimal(28,2)").alias("total"), "payments", "share")
    )
