"""Small hand-made inputs with values worked out by hand."""

import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlens.functions import formatting, text
from spendlens.operators import benford, ledger, risk, spend, stats
from spendlens.sources.sheets import MissingColumnsError, resolve_columns

# Made-up sheet lines covering padding, case, blanks, separators and bad values.
RAW = [
    ("2025-08-01", "150000", "Amma Vegetables", "CDH-1"),
    ("2025-08-01", "50000", "amma-vegetables", " cdh-2"),
    ("2025-08-02", "100000", "o'neil (dairy)", "CAFE"),
    ("2025-08-04", "300000", None, None),
    ("2025-09-01", "0.5", "A_B/C", "CDH-1"),
    ("2025-09-02", "0", "X", "CDH-1"),
    ("2025-09-02", "-10", "X", "CDH-1"),
    ("2025-09-03", "1,200", "X", "CDH-1"),
    ("not-a-date", "10", "X", "CDH-1"),
    (None, "10", "X", "CDH-1"),
]


@pytest.fixture()
def raw(spark):
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField(n, StringType()) for n in (" Date ", "AMOUNT", "Vendor", "Classes")])
    return spark.createDataFrame(RAW, schema)


def test_clean_sheet(raw):
    rows = ledger.clean_ledger(raw).orderBy("day", "amount").collect()
    assert len(rows) == 5
    assert sorted(r["vendor_clean"] for r in rows) == sorted(
        ["Amma Vegetables", "Amma Vegetables", "O'Neil Dairy", "Unknown", "A B C"]
    )
    assert sorted(r["unit"] for r in rows) == sorted(["CDH-1", "CDH-2", "CAFE", "UNCATEGORIZED", "CDH-1"])
    reasons = sorted(r["reason"] for r in ledger.rejected_lines(raw).collect())
    assert reasons == sorted(["amount_not_positive", "amount_not_positive", "amount_invalid", "date_invalid", "date_missing"])


def test_overview_and_index(raw):
    L = ledger.clean_ledger(raw)
    o = spend.overview(L).first()
    assert o["total_spend"] == Decimal("600000.50")
    assert o["mean_daily_spend"] == pytest.approx(150000.125)
    s = spend.ingest_summary(L).first()
    assert (s["records"], s["vendors"], s["units"]) == (5, 4, 4)
    idx = {r["day"].isoformat(): r for r in risk.wastage_index(spend.daily_totals(L)).collect()}
    assert idx["2025-08-01"]["index"] == pytest.approx(100)
    assert idx["2025-08-02"]["index"] == pytest.approx(50)
    assert idx["2025-08-04"]["index"] == pytest.approx(150)
    assert idx["2025-09-01"]["index"] == pytest.approx(100)
    assert [d for d, r in idx.items() if r["high_risk"]] == ["2025-08-04"]
    prof = {(r["month"].month, r["unit"]): r["index"] for r in risk.unit_risk_profile(L).collect()}
    assert prof[(8, "CDH-1")] == pytest.approx(124.9999, abs=1e-4)


def test_missing_columns_named(spark):
    df = spark.createDataFrame([("1", "2")], "date string, amount string")
    with pytest.raises(MissingColumnsError) as err:
        resolve_columns(df)
    assert err.value.missing == ("vendor", "classes")
    ok = resolve_columns(spark.createDataFrame([("1", "2", "v", "u")], "date string, amount string, vendor string, mess string"))
    assert "classes" in ok.columns


def test_names(spark):
    units = ["cdh 1", "CDH I", "CDH-01", "CDH 2", "CDH II", "CDH-02", "CAFE-1", "CAFE 1", "café", "CDH1"]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in units], "n string").select(text.canonical_unit(F.col("n"))).collect()]
    assert got == ["CDH-1"] * 3 + ["CDH-2"] * 3 + ["CAFE"] * 3 + ["CDH1"]
    generic = spark.createDataFrame([("o'neil a.b.c 3m k&k",), ("x2y",)], "n string").select(text.normalize_vendor(F.col("n")))
    assert [r[0] for r in generic.collect()] == ["O'Neil A.B.C 3M K&K", "X2Y"]
    canon = spark.createDataFrame(
        [("AMMA VEGITABLES (CDH-1)",), ("Milan Agencies CAFE",), ("Cafeteria",), ("CDH_2",)], "n string"
    ).select(text.canonical_vendor(F.col("n")))
    assert [r[0] for r in canon.collect()] == ["Amma Vegetables", "Milan Agencies", "Teria", ""]
    groups = spark.createDataFrame([("CDH-1",), ("CDH-2",), ("CAFE",), ("ADMIN",), (None,)], "n string").select(
        text.unit_group(F.col("n"))
    )
    assert [r[0] for r in groups.collect()] == ["MAIN_MESS", "MAIN_MESS", "CAFE", "UNKNOWN", "UNKNOWN"]


def test_benford_fixture(spark):
    small = spark.createDataFrame([(Decimal(x),) for x in ["0.05", "0.5", "1", "19.99", "150000", "999.99"]], "amount decimal(12,2)")
    ints = [r["digit"] for r in small.select(benford.leading_digit(F.col("amount"), "integer").alias("digit")).collect()]
    sig = [r["digit"] for r in small.select(benford.leading_digit(F.col("amount"), "significant").alias("digit")).collect()]
    assert ints == [None, None, 1, 1, 1, 9] and sig == [5, 5, 1, 1, 1, 9]
    assert benford.benford_table(small).count() == 9
    reps = [30, 18, 12, 10, 8, 7, 6, 5, 4]
    rows = [(Decimal(d),) for d, k in zip(range(1, 10), reps) for _ in range(k)]
    df = spark.createDataFrame(rows, "amount decimal(12,2)")
    rounded = benford.benford_test(benford.benford_table(df, expected="rounded")).first()
    exact = benford.benford_test(benford.benford_table(df, mode="significant", expected="exact"), strict=True).first()
    assert rounded["chi2"] == pytest.approx(0.2)
    assert exact["chi2"] == pytest.approx(0.135169, abs=1e-6)
    assert rounded["conforms"] and exact["conforms"]
    h = rounded["chi2"] / 2
    assert rounded["p_value"] == pytest.approx(math.exp(-h) * (1 + h + h * h / 2 + h ** 3 / 6))


def test_numeric_sample(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 100]], "amount double")
    m = stats.moments(df).first()
    assert m["mean"] == 22 and m["variance"] == pytest.approx(1902.5) and m["std_dev"] == pytest.approx(43.617657, abs=1e-6)
    q = stats.quartiles(df).first()
    assert (q["q1"], q["median"], q["q3"], q["iqr"]) == (2, 3, 4, 2)
    mode = stats.modal_value(df).first()
    assert mode["mode"] == 1 and mode["occurrences"] == 1
    s = stats.shape(df).first()
    assert s["skewness"] == pytest.approx(1.497537, abs=1e-6) and s["kurtosis"] == pytest.approx(0.246716, abs=1e-6)
    b = stats.box_summary(df).first()
    assert (b["lower_fence"], b["upper_fence"], b["lower_whisker"], b["upper_whisker"], b["outliers"]) == (-1, 7, 1, 4, 1)
    ks = stats.ks_normal(df.withColumn("unit", F.lit("u"))).first()
    assert ks["statistic"] == pytest.approx(0.460078, abs=1e-6)


def test_edge_cases(spark):
    empty = spark.createDataFrame([], "amount double")
    assert stats.moments(empty).first()["n"] == 0
    assert stats.quartiles(empty).first()["median"] is None
    assert stats.histogram(empty).count() == 0
    assert stats.modal_value(empty).first()["mode"] is None
    one = spark.createDataFrame([(5.0,)], "amount double")
    assert stats.moments(one).first()["std_dev"] is None
    ties = spark.createDataFrame([(5.0,), (5.0,)], "amount double")
    assert sorted(r["ecdf"] for r in stats.ecdf(ties).collect()) == [0.5, 1.0]
    const = spark.createDataFrame([(3.0,)] * 4, "amount double")
    sh = stats.shape(const).first()
    assert sh["skewness"] is None and sh["kurtosis"] is None
    assert [r["count"] for r in stats.histogram(const).collect()][0] == 4


def test_inr_labels(spark):
    vals = [999.0, 1000.0, 99999.0, 100000.0, 1e7, 1e10, -1234567.0]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "v double").select(formatting.inr_label(F.col("v"))).collect()]
    assert got == ["₹999", "₹1.0K", "₹100.0K", "₹1.00L", "₹1.00Cr", "₹1000.00Cr", "₹-1,234,567"]


def test_fixed_decimals_round_half_even_on_binary(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1234.5678,)], "v double")
    got = [r[0] for r in df.select(formatting.fixed(F.col("v"), 2)).collect()]
    assert got == [f"{0.125:.2f}", f"{2.675:.2f}", f"{1234.5678:.2f}"]
    assert [r[0] for r in df.select(formatting.signed_fixed(F.col("v") - 1, 2)).collect()][0] == "-0.88"


def test_results_do_not_depend_on_partitioning(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    from spendlens.plans.dashboard import ledger as load

    L = load(spark, data)
    a = spend.daily_totals(L).collect()
    b = spend.daily_totals(L.repartition(7, "vendor")).collect()
    assert a == b
