"""The dashboard's tables agree with each other and with the jobs that compute them alone."""

from pyspark.sql import functions as F

from spendlens.operators import stats
from spendlens.operators.ranking import rank_counts
from spendlens.plans import audit, dashboard, refresh


def test_control_totals_agree(spark, small_dir):
    got = {r["table_name"]: r for r in refresh.dashboard_refresh(spark, small_dir).collect()}
    total = dashboard.ledger(spark, small_dir).agg({"amount": "sum"}).first()[0]
    assert len(got) == 14
    for name in ("spend_overview", "monthly_totals", "unit_share", "wastage_index", "network_edges"):
        assert got[name]["spend"] == total
    assert got["wastage_index"]["rows"] == dashboard.wastage_index(spark, small_dir).count()
    assert got["benford_report"]["spend"] is None and got["summary_statistics"]["rows"] == 12


def test_tables_from_shared_sums_equal_those_of_the_jobs(spark, small_dir):
    tables = refresh.dashboard_tables(dashboard.ledger(spark, small_dir).select(*refresh.COLUMNS))
    for name in ("monthly_totals", "unit_share", "wastage_index", "unit_risk_profile", "risk_report"):
        got, alone = tables[name](), getattr(dashboard, name)(spark, small_dir)
        assert got.dtypes == alone.dtypes
        assert got.collect() == alone.collect()


def test_quantiles_sort_only_the_slices_they_fall_in(spark):
    counts = spark.range(10_000).select(F.col("id").cast("double").alias("x"), F.lit(2).alias("c"))
    ranked = rank_counts(counts, "x", places=[F.col("n") / 2])
    assert ranked.agg(F.min("x"), F.max("x"), F.min("before"), F.max("n")).first() == (4000.0, 4999.0, 8000, 20_000)


def test_shape_from_counts(spark, small_dir):
    amounts = dashboard.ledger(spark, small_dir).select("amount")
    got, want = stats.shape_of_counts(stats.value_counts(amounts)).first(), audit.shape_stats(spark, small_dir).first()
    assert all(abs(g - w) < 1e-9 * abs(w) for g, w in zip(got, want))
    same = spark.createDataFrame([(0.1, 3)], "x double, c long")
    assert stats.shape_of_counts(same).first() == (None, None)
    assert stats.shape_of_counts(same.where("x > 1")).count() == 0
