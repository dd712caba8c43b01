"""Payment sheets that were sent again, whole or in part."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import discard, materialize

LINE = ("date", "amount", "vendor", "classes", "bill_no", "remarks")


def _digits(start: int) -> Column:
    """60 bits of a line's digest as a number that can be summed without overflow."""
    return F.conv(F.substring("line", start, 15), 16, 10).cast("decimal(20,0)")


def resent_sheets(sheets: DataFrame) -> DataFrame:
    """upload_id, original_upload_id and lines of every sheet whose set of distinct lines an earlier one has.

    A set is known by its size and the sums of its lines' digests, 120 bits in
    all, which partial aggregation adds up: no sheet is ever gathered or sorted.
    """
    line = F.sha2(F.to_json(F.struct(*LINE)), 256).alias("line")
    distinct = sheets.select("upload_id", "uploaded_at", line).groupBy("upload_id", "line").agg(
        F.count(F.lit(1)).alias("n"), F.min("uploaded_at").alias("at"))
    content = ["distinct_lines", "low", "high"]
    by_sheet = distinct.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("distinct_lines"), F.sum(_digits(1)).alias("low"), F.sum(_digits(16)).alias("high"),
        F.sum("n").alias("lines"), F.min("at").alias("at"))
    first = by_sheet.groupBy(*content).agg(F.min(F.struct("at", "upload_id")).alias("first"), F.count(F.lit(1)).alias("sheets"))
    return (
        by_sheet.join(first.where("sheets > 1"), content).where("upload_id != first.upload_id")
        .select("upload_id", F.col("first.upload_id").alias("original_upload_id"), "lines")
    )


def with_totals(resent: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add what each re-sent sheet would wrongly add to the ledger's total."""
    totals = ledger.groupBy("upload_id").agg(F.sum("amount").alias("total"))
    return resent.join(totals, "upload_id", "left").withColumn("total", F.coalesce("total", F.lit(0)).cast("decimal(28,2)"))


#: What makes two cleaned lines equal; nulls equal nulls.
CLEANED_LINE = ("day", "vendor", "unit", "amount", "bill_no")


def first_arrivals(lines: DataFrame, earlier: list[DataFrame], days: int) -> tuple[DataFrame, DataFrame]:
    """Part cleaned ``lines`` into those that arrive first and those that repeat another sheet's line.

    A line repeats one that arrived at most ``days`` times 24 hours before it, among the
    ``lines`` themselves or those of the tables ``earlier``, whether or not that one was a
    repeat itself.  Equal lines of one sheet don't repeat each other.  Only the arrival
    right before matters, so a sheet counts once for a line, however often it holds it.
    The arrivals and the repeats among them are stored, as several readers need them.
    """
    line = F.unhex(F.sha2(F.to_json(F.struct(*CLEANED_LINE)), 256)).alias("line")
    arrival = ["line", "uploaded_at", "upload_id"]

    def arrivals(rows: DataFrame, new: bool) -> DataFrame:
        return rows.select(line, "uploaded_at", "upload_id").distinct().withColumn("new", F.lit(new))

    now = materialize(arrivals(lines, True), "arrivals")
    known = [arrivals(rows, False).join(now, "line", "left_semi") for rows in earlier]
    before = F.lag("uploaded_at").over(Window.partitionBy("line").orderBy("uploaded_at", "upload_id"))
    again = materialize(
        reduce(DataFrame.unionByName, known, now).withColumn("before", before)
        .where(F.col("new") & (F.col("before") >= F.col("uploaded_at") - F.make_dt_interval(F.lit(days)))).select(*arrival),
        "repeats",
    )
    discard(now)
    keyed = lines.withColumn("line", line)
    return keyed.join(again, arrival, "left_anti").drop("line"), keyed.join(again, arrival, "left_semi").drop("line")
