"""The uploaded ledger against the warehouse, with names made comparable.

Both sides spell vendors and units in their own ways.  Names are first brought to
one form; then payments are compared by value, never line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import materialize
from spendlens.functions.text import canonical_unit, canonical_vendor, strip, upper_trim

PAYMENT = ("day", "vendor", "unit", "amount")


def comparable(rows: DataFrame, aliases: DataFrame, vendor: str = "vendor") -> DataFrame:
    """``rows`` with the vendor in its comparable form: unit codes and known typos gone, aliases applied.

    The form may be empty, where a name was nothing but a unit code.  Payments are many
    and names are few, so each distinct name is cleaned once and the forms are stored.
    """
    known = aliases.select(F.col("alias").alias("__cleaned"), F.col("canonical_name").alias("__name"))
    names = rows.select(vendor).distinct().withColumn("__cleaned", canonical_vendor(upper_trim(vendor)))
    forms = names.join(known, "__cleaned", "left").select(
        vendor, canonical_vendor(F.coalesce("__name", "__cleaned")).alias("__form"))
    named = rows.join(materialize(forms, "vendor-forms"), vendor, "left")
    return named.withColumn(vendor, F.col("__form")).select(*rows.columns)


def ledger_payments(ledger: DataFrame, aliases: DataFrame) -> DataFrame:
    """day, vendor, unit, amount and bill_no of every ledger line, names comparable."""
    return comparable(ledger.select("day", "vendor", canonical_unit("unit").alias("unit"), "amount", "bill_no"), aliases)


def warehouse_payments(extract: DataFrame, aliases: DataFrame) -> DataFrame:
    """expense_id, day, vendor, unit and amount of every extracted warehouse payment, names comparable."""
    rows = extract.select("expense_id", F.col("full_date").alias("day"), F.col("vendor_name").alias("vendor"),
                          F.col("mess_unit_name").alias("unit"), "amount")
    return comparable(rows, aliases)


def reconcile(ledger: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Every distinct payment that one side holds more often than the other.

    Both sides are counted in one aggregation, so copies balance without a join and
    a line repeated very often leaves each task as one row.
    """
    def side(rows: DataFrame, in_ledger: int) -> DataFrame:
        return rows.select("day", "vendor", "unit", F.col("amount").cast("decimal(18,2)").alias("amount"),
                           F.lit(in_ledger).alias("l"), F.lit(1 - in_ledger).alias("w"))

    counted = side(ledger, 1).unionByName(side(warehouse, 0)).groupBy(*PAYMENT).agg(
        F.sum("l").alias("ledger_copies"), F.sum("w").alias("warehouse_copies"))
    surplus = F.col("ledger_copies") - F.col("warehouse_copies")
    return counted.where(surplus != 0).withColumn("difference", (F.col("amount") * surplus).cast("decimal(28,2)"))


def previous_payment(warehouse: DataFrame, ledger: DataFrame) -> DataFrame:
    """For every warehouse payment, the last earlier day on which the ledger paid its vendor.

    The answer depends only on vendor and day, so ledger and questions are first brought
    to one row a vendor and day.  On that timeline the last ledger day is carried forward;
    a vendor has no more rows there than the calendar has days, however many payments.
    """
    paid = ledger.groupBy("vendor", "day").agg(F.sum("amount").cast("decimal(28,2)").alias("total"))
    asked = warehouse.select("vendor", "day").distinct()
    timeline = (
        paid.unionByName(asked.withColumn("total", F.lit(None).cast("decimal(28,2)")))
        .groupBy("vendor", "day").agg(F.max("total").alias("total"))
    )
    before = Window.partitionBy("vendor").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("total").isNotNull(), F.struct("day", "total")), ignorenulls=True).over(before)
    answers = timeline.select("vendor", "day", last.alias("last"))
    return warehouse.join(answers, ["vendor", "day"]).select(
        "expense_id", F.col("day").alias("full_date"), "vendor", "amount", F.col("last.day").alias("previous_day"),
        F.col("last.total").alias("previous_total"), F.date_diff("day", "last.day").alias("days_since"),
    )


def bills_paid_again(ledger: DataFrame) -> DataFrame:
    """Bills, by vendor and number, with more than one payment that differs in day, unit or amount.

    Instalments show up too; a reader has to tell them apart.
    """
    bill = F.upper(strip("bill_no"))
    known = ledger.withColumn("bill_no", bill).where("bill_no != '' AND vendor NOT IN ('', 'Unknown')")
    payments = known.select("vendor", "bill_no", "day", "unit", "amount").distinct()
    return payments.groupBy("vendor", "bill_no").agg(
        F.count(F.lit(1)).alias("payments"), F.countDistinct("unit").alias("units"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("amount").cast("decimal(28,2)").alias("total"),
    ).where("payments > 1")
