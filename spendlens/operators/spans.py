"""Distinct vendors over any span of months, from one stored summary a month.

A month's summary is a HyperLogLog sketch of the vendors paid in it.  Sketches
merge without loss, so a span is answered from its months' sketches alone, and a
new month is added by reading its own payments only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: 2 ** 14 registers: a standard error below 1%, at about 16 kB a month.
LOG_REGISTERS = 14


def month_summaries(ledger: DataFrame) -> DataFrame:
    """month and the sketch of its vendors."""
    return ledger.groupBy(F.trunc("day", "month").alias("month")).agg(F.hll_sketch_agg("vendor_clean", LOG_REGISTERS).alias("vendors"))


def store_months(ledger: DataFrame, folder: str) -> None:
    """Store the summaries of the ledger's months; a month stored before is replaced, others stay."""
    month_summaries(ledger).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(folder)


def read_months(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("vendors binary, month date").parquet(folder)


def vendors_in_spans(summaries: DataFrame) -> DataFrame:
    """first_month, last_month, vendors_est for every pair of stored months, the same month included.

    Each summary goes to the spans that hold its month; there are as many months as the calendar has.
    """
    months = summaries.agg(F.array_sort(F.collect_set("month"))).scalar()
    spans = summaries.withColumn("months", months)
    spans = spans.withColumn("first_month", F.explode(F.filter("months", lambda m: m <= F.col("month"))))
    spans = spans.withColumn("last_month", F.explode(F.filter("months", lambda m: m >= F.col("month"))))
    return spans.groupBy("first_month", "last_month").agg(F.hll_sketch_estimate(F.hll_union_agg("vendors")).alias("vendors_est"))
