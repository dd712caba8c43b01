"""Re-sent sheets, chosen statistics and the merging of warehouse names."""

from collections import defaultdict

import pytest

from spendlens.operators import stats
from spendlens.operators.resent import LINE, resent_sheets
from spendlens.plans import audit, dashboard, warehouse


def test_resent_sheets_match_a_plain_comparison(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/ledger_csv.parquet")
    # One sheet is sent again with a repeated line, so that there is something to find.
    upload = rows.agg({"upload_id": "min"}).first()[0]
    copy = rows.where(f"upload_id = {upload}").selectExpr("-1L upload_id", "uploaded_at + INTERVAL 999 DAYS uploaded_at", *LINE)
    rows = rows.select("upload_id", "uploaded_at", *LINE).unionByName(copy).unionByName(copy.limit(1))
    content, at, lines = defaultdict(set), {}, defaultdict(int)
    for r in rows.collect():
        key = r["upload_id"]
        content[key].add(tuple(r[c] for c in LINE))
        at[key] = min(at.get(key, r["uploaded_at"]), r["uploaded_at"])
        lines[key] += 1
    first, want = {}, set()
    for key in sorted(content, key=lambda k: (at[k], k)):
        original = first.setdefault(frozenset(content[key]), key)
        if original != key:
            want.add((key, original, lines[key]))
    assert {tuple(r) for r in resent_sheets(rows).collect()} == want and any(w[0] == -1 for w in want)


def test_resent_totals(spark, small_dir):
    ledger = dashboard.ledger(spark, small_dir)
    for r in dashboard.resent_sheets(spark, small_dir).collect():
        assert r["total"] == (ledger.where(f"upload_id = {r['upload_id']}").agg({"amount": "sum"}).first()[0] or 0)


def test_chosen_statistics(spark):
    df = spark.sql("SELECT CAST(a AS DECIMAL(18,2)) amount FROM VALUES (1), (2), (2), (1999) t(a)")
    got = {r["statistic"]: (r["value"], r["label"]) for r in stats.chosen_statistics(df).collect()}
    assert set(got) == set(stats.STATISTICS)
    assert got["Mean"] == (501.0, "₹501") and got["Mode"] == (2.0, "₹2") and got["Max"] == (1999.0, "₹2.0K")
    assert got["Q3 (75th %ile)"][0] == 501.25 and got["Skewness"][1] == "1.1547"
    few = stats.chosen_statistics(df, ["Kurtosis", "Median"]).collect()
    assert {r["statistic"]: (r["value"], r["label"]) for r in few} == {k: got[k] for k in ("Kurtosis", "Median")}
    assert stats.chosen_statistics(df.where("amount < 0")).count() == 0
    one = {r["statistic"]: r["label"] for r in stats.chosen_statistics(df.where("amount = 1")).collect()}
    assert len(one) == 12 and one["Std Dev"] is None and one["Skewness"] is None
    with pytest.raises(ValueError, match="at least one"):
        stats.chosen_statistics(df, [])


def test_chosen_statistics_of_the_ledger(spark, small_dir):
    mean = audit.summary_statistics(spark, small_dir, ["Mean"]).first()["value"]
    assert mean == pytest.approx(audit.moments(spark, small_dir).first()["mean"], rel=1e-12)


def test_consolidation_repoints_payments_to_the_lowest_id(spark, odd_dir):
    fact = {r["expense_id"]: r for r in spark.read.parquet(f"{odd_dir}/fact_expense.parquet").collect()}
    names = {r["mess_unit_id"]: r["unit"] for r in warehouse.unit_name_map(spark, odd_dir).collect()}
    lowest = {}
    for k in sorted(names):
        lowest.setdefault(names[k], k)
    rows = warehouse.warehouse_consolidate(spark, odd_dir).collect()
    assert len(rows) == len(fact)
    for r in rows:
        before = fact[r["expense_id"]]
        unit = before["mess_unit_id"]
        assert r["mess_unit_id"] == (lowest[names[unit]] if names.get(unit) else unit)
        assert (r["date_id"], r["amount"]) == (before["date_id"], before["amount"])
