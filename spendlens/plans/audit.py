"""Distribution and Benford audit jobs over the cleaned ledger and the warehouse.

Each job takes a Spark session and a data folder of ``<table>.parquet``
datasets and returns one result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.config import materialize
from spendlens.operators import benford, stats
from spendlens.plans.dashboard import ledger
from spendlens.sources.tables import FACT, read_table


def moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.moments(ledger(spark, data_dir))


def quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.quartiles(ledger(spark, data_dir))


def quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_quartiles(ledger(spark, data_dir), by=("unit",))


def modal_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.modal_value(ledger(spark, data_dir))


def shape_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.shape(ledger(spark, data_dir))


def summary_stats_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.summary_stats(ledger(spark, data_dir), by=("unit",))


def summary_statistics(spark: SparkSession, data_dir: str, chosen=stats.STATISTICS) -> DataFrame:
    """The statistics that a user picks, with display labels; the ledger is cleaned once for all of them."""
    return stats.chosen_statistics(materialize(ledger(spark, data_dir).select("amount"), "amounts"), chosen)


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.histogram(ledger(spark, data_dir))


def log_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.histogram(ledger(spark, data_dir), log=True)


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.box_summary(ledger(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.iqr_outliers(ledger(spark, data_dir))


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.density(ledger(spark, data_dir), points=200)


def amount_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.ecdf(ledger(spark, data_dir))


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.qq_points(ledger(spark, data_dir))


def pp_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.pp_points(ledger(spark, data_dir))


def shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.shapiro_wilk(ledger(spark, data_dir), by=("unit",))


def ks_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.ks_normal(ledger(spark, data_dir), by=("unit",))


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.normality_test(ledger(spark, data_dir), by=("unit",))


def distinct_vendor_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vendors per (month, unit) from a HyperLogLog++ sketch."""
    return (
        ledger(spark, data_dir)
        .groupBy("month", "unit")
        .agg(F.approx_count_distinct("vendor_clean", rsd=0.01).alias("vendors_est"))
    )


def benford_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return benford.benford_table(ledger(spark, data_dir), mode="integer", expected="rounded").drop("n").orderBy("digit")


def benford_test(spark: SparkSession, data_dir: str) -> DataFrame:
    table = benford.benford_table(ledger(spark, data_dir), mode="integer", expected="rounded")
    return benford.benford_test(table)


def benford_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return benford.benford_report(benford_table(spark, data_dir))


def benford_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    by = ("vendor_clean",)
    table = benford.benford_table(ledger(spark, data_dir), mode="integer", expected="rounded", by=by)
    return benford.benford_test(table, by=by).drop("critical")


def _positive_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FACT).select("amount").where(F.col("amount") > 0)


def benford_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = benford.benford_table(_positive_facts(spark, data_dir), mode="significant", expected="exact")
    return t.select("digit", "observed", "expected_count", "observed_pct", "expected_pct").orderBy("digit")


def benford_warehouse_test(spark: SparkSession, data_dir: str) -> DataFrame:
    t = benford.benford_table(_positive_facts(spark, data_dir), mode="significant", expected="exact")
    r = benford.benford_test(t, strict=True)
    return r.select("n", "chi2", F.lit(8).alias("df"), "critical", "p_value", "conforms")
