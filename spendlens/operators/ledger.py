"""Cleaning uploaded payment sheets into the canonical ledger.

The canonical ledger has one row per payment line that passes validation::

    day DATE, month DATE, month_label STRING, vendor STRING,
    vendor_clean STRING, unit STRING, amount DECIMAL(18,2), <extra columns>

Cleaning is a chain of narrow column expressions: no shuffle, no Python, so
it runs at scan speed and fuses with whatever aggregation follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.parsing import is_blank, parse_amount, parse_date
from spendlens.functions.text import normalize_vendor, strip
from spendlens.sources.sheets import resolve_columns

RAW_COLUMNS = ("date", "amount", "vendor", "classes")
UNKNOWN_VENDOR = "UNKNOWN"
UNCATEGORIZED_UNIT = "UNCATEGORIZED"
MONTH_LABEL_FORMAT = "MMM yyyy"

# Rejection reasons, in the order they are tested.
DATE_MISSING = "date_missing"
AMOUNT_INVALID = "amount_invalid"
AMOUNT_NOT_POSITIVE = "amount_not_positive"
DATE_INVALID = "date_invalid"


def month_label(day: Column) -> Column:
    """'Aug 2025' style label of a date's month."""
    return F.date_format(day, MONTH_LABEL_FORMAT)


def _parsed(raw: DataFrame, amount_type: str, date_formats) -> DataFrame:
    precision, scale = (int(x) for x in amount_type[amount_type.index("(") + 1 : -1].split(","))
    return raw.withColumns(
        {
            "__amount": parse_amount(F.col("amount"), precision, scale),
            "__day": parse_date(F.col("date"), date_formats),
        }
    )


def _reason(date_text: Column, amount: Column, day: Column) -> Column:
    date_blank = is_blank(date_text)
    return (
        F.when(date_blank, F.lit(DATE_MISSING))
        .when(amount.isNull(), F.lit(AMOUNT_INVALID))
        .when(amount <= 0, F.lit(AMOUNT_NOT_POSITIVE))
        .when(day.isNull(), F.lit(DATE_INVALID))
    )


def _valid() -> Column:
    """Lines without a reason for rejection; a blank date gives no day."""
    return (F.col("__amount") > 0) & F.col("__day").isNotNull()


def fill_vendor(vendor: Column) -> Column:
    return F.when(vendor.isNull() | (vendor == ""), F.lit(UNKNOWN_VENDOR)).otherwise(vendor)


def clean_unit(classes: Column) -> Column:
    return F.when(is_blank(classes), F.lit(UNCATEGORIZED_UNIT)).otherwise(F.upper(strip(classes)))


def clean_ledger(
    raw: DataFrame,
    amount_type: str = "decimal(18,2)",
    date_formats=(),
) -> DataFrame:
    """Validate and clean raw sheet lines into the canonical ledger.

    Lines with a missing or impossible date, or an amount that is not a
    positive number, are dropped (see :func:`rejected_lines`).  Repeated lines
    are kept: every line is a payment.  Columns beyond the four required ones
    pass through unchanged.
    """
    raw = resolve_columns(raw)
    extras = [c for c in raw.columns if c not in RAW_COLUMNS]
    kept = _parsed(raw, amount_type, date_formats).where(_valid())
    vendor = fill_vendor(F.col("vendor"))
    return kept.select(
        F.col("__day").alias("day"),
        F.trunc(F.col("__day"), "month").alias("month"),
        month_label(F.col("__day")).alias("month_label"),
        vendor.alias("vendor"),
        normalize_vendor(vendor).alias("vendor_clean"),
        clean_unit(F.col("classes")).alias("unit"),
        F.col("__amount").alias("amount"),
        *extras,
    )


def rejected_lines(raw: DataFrame, amount_type: str = "decimal(18,2)", date_formats=()) -> DataFrame:
    """The raw lines that :func:`clean_ledger` drops, each with its first failing reason.

    Together with the cleaned ledger this accounts for every input line
    exactly once, so it can serve as a quarantine table.
    """
    raw = resolve_columns(raw)
    dropped = _parsed(raw, amount_type, date_formats).where(~F.coalesce(_valid(), F.lit(False)))
    reason = _reason(F.col("date"), F.col("__amount"), F.col("__day"))
    return dropped.withColumn("reason", reason).drop("__amount", "__day")


def in_month(df: DataFrame, year: int, month: int, col: str = "day") -> DataFrame:
    """Keep one calendar month with a half-open date range (pushes down to Parquet)."""
    start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    return df.where((F.col(col) >= start) & (F.col(col) < F.add_months(start, 1)))
