"""Physical-plan checks: the jobs stay inside the JVM and never window the ledger unpartitioned."""

import re

import pytest
from pyspark.sql import functions as F

from spendlens.functions.text import title_case
from spendlens.operators import aliases, ledger, reconcile, resent
from spendlens.plans import audit, dashboard, mining, network, warehouse

JOBS = [
    (dashboard, "cleaned_ledger"), (dashboard, "daily_totals"), (dashboard, "wastage_index"),
    (dashboard, "unit_risk_profile"), (dashboard, "zscore_outliers"), (dashboard, "spend_by_period"),
    (dashboard, "top_vendors"), (dashboard, "duplicate_payments"), (audit, "moments"),
    (audit, "benford_by_vendor"), (audit, "shapiro_wilk"), (audit, "quartiles_approx"),
    (warehouse, "monthly_wastage_report"), (warehouse, "vendor_canonical_map"),
    (warehouse, "integrity_check"), (mining, "baskets"), (network, "network_edges"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("key", JOBS, ids=lambda k: k[1])
def test_no_python_in_plan(spark, small_dir, key):
    module, name = key
    plan = _plan(getattr(module, name)(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def _window_groups(line: str) -> list[str]:
    """Top-level bracket groups of a Window node: expressions, [partition keys], [order]."""
    text = line[line.index("Window [") + len("Window "):]
    groups, depth, start = [], 0, None
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i + 1
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start:i])
    return groups


def _partitioned(line: str) -> bool:
    # Spark leaves empty lists out, so the partition keys are the second
    # group exactly when that group holds no sort directions.
    groups = _window_groups(line)
    return len(groups) >= 2 and not re.search(r" (ASC|DESC)\b", groups[1])


def test_window_parsing():
    part = "+- Window [row_number() windowspecdefinition(g#1L, id#0L ASC NULLS FIRST) AS r#2], [g#1L], [id#0L ASC NULLS FIRST]"
    whole = "+- Window [row_number() windowspecdefinition(id#0L ASC NULLS FIRST) AS r#4], [id#0L ASC NULLS FIRST]"
    keyed = "+- Window [sum(t#1) windowspecdefinition(_w0#2, specifiedwindowframe(RowFrame)) AS s#3], [_w0#2]"
    assert _partitioned(part) and _partitioned(keyed) and not _partitioned(whole)


@pytest.mark.parametrize("key", [(audit, "shapiro_wilk"), (dashboard, "wastage_index"), (warehouse, "monthly_wastage_report")],
                         ids=lambda k: k[1])
def test_windows_are_partitioned(spark, small_dir, key):
    # Windows in these jobs run over per-payment rows (bounded groups) or over
    # daily tables per month; each must carry partition keys.
    module, name = key
    plan = _plan(getattr(module, name)(spark, small_dir))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        assert _partitioned(line), line


def test_names_are_cleaned_apart_from_payments(spark):
    rows = spark.createDataFrame([("Milk (CDH-1)", 1), ("MILK", 2), (None, 3)], "vendor string, n int")
    known = spark.createDataFrame([("Milk", "Dairy")], "alias string, canonical_name string")
    named = reconcile.comparable(rows, known)
    assert sorted(named.collect(), key=lambda r: r.n) == [("Dairy", 1), ("Dairy", 2), (None, 3)]
    assert "regexp_replace" not in _plan(named)


def test_values_are_parsed_once_to_choose_lines(spark):
    raw = spark.createDataFrame([(" 2025-08-01", "5", "Milk", "CDH-1"), ("2025-08-32", "5", "Milk", "CDH-1"), (None, "5", "Milk", "CDH-1"),
                                 ("2025-08-01", "-5", "Milk", "CDH-1"), ("2025-08-01", "x", "Milk", "CDH-1")],
                                "date string, amount string, vendor string, classes string")
    clean = ledger.clean_ledger(raw).select("unit")
    assert clean.count() == 1
    # One pattern for the amount and one for the date.
    assert len(re.findall(r"regexp_(?:extract|replace)\((?:amount|date)#", _plan(clean))) == 2
    rejected = ledger.rejected_lines(raw)
    assert sorted(r.reason for r in rejected.collect()) == ["amount_invalid", "amount_not_positive", "date_invalid", "date_missing"]
    assert len(re.findall(r"regexp_(?:extract|replace)\((?:amount|date)#", _plan(rejected.select("vendor")))) == 2


def test_spellings_are_counted_before_their_keys_are_made(spark):
    payments = spark.range(7).select(F.lit("Milk Depott").alias("vendor_clean"))
    vendors = spark.createDataFrame([(1, "Milk Depot")], "vendor_id long, vendor_name string")
    known = spark.createDataFrame([], "alias string, canonical_name string")
    found = aliases.alias_candidates(payments, vendors, known)
    assert "Range (0, 7" not in _plan(found)
    assert found.collect() == [("Milk Depott", "Milk Depot", 7)]


def test_plain_names_are_cased_without_splitting(spark):
    names = {"milk depot 12": "Milk Depot 12", "o'neil": "O'Neil", "3m foods": "3M Foods", "CAFÉ été": "Café Été", "": ""}
    cased = spark.createDataFrame([(n,) for n in names], "n string").repartition(2).select("n", title_case("n"))
    assert dict(map(tuple, cased.collect())) == names
    assert "initcap" in _plan(cased)


def test_repeats_are_found_once_for_both_tables(spark):
    lines = spark.createDataFrame([(k, f"2025-08-0{k}", "Milk") for k in (1, 2)], "upload_id long, at string, vendor string").select(
        "upload_id", F.to_timestamp("at").alias("uploaded_at"), F.lit(None).cast("date").alias("day"), "vendor",
        F.lit("CDH-1").alias("unit"), F.lit(5).alias("amount"), F.lit("b").alias("bill_no"))
    kept, repeats = resent.first_arrivals(lines, [], 30)
    assert [r.upload_id for r in kept.collect()] == [1] and [r.upload_id for r in repeats.collect()] == [2]
    assert "Window" not in _plan(kept) + _plan(repeats)
