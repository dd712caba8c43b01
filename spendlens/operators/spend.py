"""Spend roll-ups over the canonical ledger.

All money sums stay decimal, so totals are exact and do not depend on how the
data is partitioned.  Every roll-up is a partial-then-final aggregation: each
task pre-aggregates its rows before the shuffle, so even a vendor or unit
holding a third of all rows costs one small row per task to move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import materialize
from spendlens.operators.ledger import month_label


def daily_totals(ledger: DataFrame, amount: str = "amount") -> DataFrame:
    """Spend per day that has payments, in date order."""
    return (
        ledger.groupBy("day")
        .agg(F.sum(amount).alias("total"))
        .orderBy("day")
    )


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """Spend per calendar month in month order, also in lakhs (1e5 rupees)."""
    return (
        ledger.groupBy(F.trunc("day", "month").alias("month"))
        .agg(F.sum("amount").alias("total"))
        .select(
            "month",
            month_label(F.col("month")).alias("month_label"),
            "total",
            (F.col("total").cast("double") / 1e5).alias("total_lakhs"),
        )
        .orderBy("month")
    )


def overview(ledger: DataFrame) -> DataFrame:
    """Total spend, payments, mean daily spend (over days with payments), vendors."""
    agg = ledger.agg(
        F.sum("amount").alias("total_spend"),
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("day").alias("days"),
        F.countDistinct("vendor_clean").alias("vendors"),
    )
    return agg.select(
        "total_spend",
        "payments",
        F.try_divide(F.col("total_spend"), F.col("days")).cast("double").alias("mean_daily_spend"),
        "vendors",
    )


def ingest_summary(ledger: DataFrame) -> DataFrame:
    """Records, distinct clean vendors and distinct units after an upload."""
    return ledger.agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("vendor_clean").alias("vendors"),
        F.countDistinct("unit").alias("units"),
    )


def unit_share(ledger: DataFrame) -> DataFrame:
    """Spend per unit, largest first, with its percentage of all spend.

    The grand total is a scalar subquery over the unit totals, which are summed once.
    """
    totals = ledger.groupBy("unit").agg(F.sum("amount").alias("total"))
    grand = totals.agg(F.sum("total")).scalar()
    return (
        totals.withColumn("share_pct", F.try_divide(F.col("total").cast("double"), grand.cast("double")) * 100.0)
        .orderBy(F.col("total").desc(), F.col("unit").asc())
    )


def top_by_total(ledger: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The k keys with the largest summed amount, ranked, ties by key ascending."""
    totals = ledger.groupBy(key).agg(F.sum("amount").alias("total"))
    top = totals.orderBy(F.col("total").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("total").desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, "total")


def top_vendors(ledger: DataFrame, k: int = 10) -> DataFrame:
    return top_by_total(ledger, "vendor_clean", k)


def average_daily_spend(daily: DataFrame) -> DataFrame:
    """Mean daily total of each month, over the days that have payments."""
    return (
        daily.groupBy(F.trunc("day", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            (F.sum("total").cast("double") / F.count(F.lit(1))).alias("mean_daily"),
        )
        .orderBy("month")
    )


def moving_average(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean over the observed days within ``days`` calendar days.

    The input is the daily table, one row per date, so this window is
    bounded by the calendar, not by the number of payments.
    """
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "day", "total", F.avg(F.col("total").cast("double")).over(w).alias(f"ma{days}")
    ).orderBy("day")


DUPLICATE_KEYS = ("day", "vendor", "unit", "amount", "bill_no")


def duplicate_payments(ledger: DataFrame, keys=DUPLICATE_KEYS) -> DataFrame:
    """Payment lines that occur more than once, for an auditor to confirm or remove.

    Lines are identical when all ``keys`` match (nulls match nulls).  ``kind``
    says whether the copies sit in one sheet (``same_sheet``), each in its own
    sheet, as when a sheet is sent again (``resent_sheet``), or both.
    """
    keys = list(keys)
    groups = ledger.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("upload_id").alias("sheets"),
        F.min("upload_id").alias("first_upload_id"),
        F.min("uploaded_at").alias("first_seen"),
        F.max("uploaded_at").alias("last_seen"),
    )
    kind = (
        F.when(F.col("sheets") == 1, F.lit("same_sheet"))
        .when(F.col("copies") == F.col("sheets"), F.lit("resent_sheet"))
        .otherwise(F.lit("both"))
    )
    return groups.where(F.col("copies") > 1).withColumn("kind", kind)


def late_lines(ledger: DataFrame, days: int = 14) -> DataFrame:
    """Per month and unit: lines, those uploaded more than ``days`` days after their payment, and the longest delay."""
    delay = F.date_diff(F.to_date(F.to_utc_timestamp("uploaded_at", F.current_timezone())), F.col("day"))
    late = F.col("delay") > days
    return ledger.withColumn("delay", delay).groupBy("month", "unit").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"),
        F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("late_total"),
        F.max("delay").alias("max_delay"),
    )


def unit_month_matrix(ledger: DataFrame) -> DataFrame:
    """Spend of every unit in every month of the ledger, 0 where it paid nothing.

    The grid has one row per unit and month, however large the ledger is.  A unit's
    months are gathered in a map, and those of the whole ledger looked up in it.
    """
    paid = materialize(ledger.groupBy("unit", "month").agg(F.sum("amount").alias("total")), "unit-months")
    months = paid.agg(F.collect_set("month")).scalar()
    units = paid.groupBy("unit").agg(F.map_from_entries(F.collect_list(F.struct("month", "total"))).alias("paid"))
    total = F.coalesce(F.element_at("paid", F.col("month")), F.lit(0)).cast("decimal(28,2)")
    return units.select("unit", "paid", F.explode(months).alias("month")).select("unit", "month", total.alias("total"))


def supplier_dependency(ledger: DataFrame) -> DataFrame:
    """Per unit: its vendors, the one paid most, that vendor's share and the sum of squared shares."""
    paid = ledger.groupBy("unit", "vendor_clean").agg(F.sum("amount").alias("paid"))
    amount = F.col("paid").cast("double")
    return paid.groupBy("unit").agg(
        F.count(F.lit(1)).alias("vendors"), F.sum("paid").cast("decimal(28,2)").alias("total"),
        F.min(F.struct((-F.col("paid")).alias("less"), F.col("vendor_clean").alias("name"))).alias("top"),
        F.sum(amount * amount).alias("squares"),
    ).select(
        "unit", "vendors", "total", F.col("top.name").alias("top_vendor"),
        (-F.col("top.less").cast("double") / F.col("total").cast("double")).alias("top_share"),
        (F.col("squares") / F.pow(F.col("total").cast("double"), F.lit(2.0))).alias("concentration"),
    )
