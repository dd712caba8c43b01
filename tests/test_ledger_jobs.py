import pytest

from spendlens.plans import dashboard, ledger_sql
from tests.oracle import assert_same

JOBS = {
    "cleaned_ledger": ledger_sql.CLEANED_LEDGER_SQL,
    "ingest_rejects": ledger_sql.INGEST_REJECTS_SQL,
    "ingest_summary": ledger_sql.INGEST_SUMMARY_SQL,
    "vendor_name_map": ledger_sql.VENDOR_NAME_MAP_SQL,
    "daily_totals": ledger_sql.DAILY_TOTALS_SQL,
    "monthly_totals": ledger_sql.MONTHLY_TOTALS_SQL,
    "spend_overview": ledger_sql.SPEND_OVERVIEW_SQL,
    "unit_share": ledger_sql.UNIT_SHARE_SQL,
    "top_vendors": ledger_sql.TOP_VENDORS_SQL,
    "average_daily_spend": ledger_sql.AVERAGE_DAILY_SPEND_SQL,
    "moving_average_spend": ledger_sql.MOVING_AVERAGE_SPEND_SQL,
    "wastage_index": ledger_sql.WASTAGE_INDEX_SQL,
    "high_risk_days": ledger_sql.HIGH_RISK_DAYS_SQL,
    "top_risk_days": ledger_sql.TOP_RISK_DAYS_SQL,
    "unit_risk_profile": ledger_sql.UNIT_RISK_PROFILE_SQL,
    "monthly_wastage_summary": ledger_sql.MONTHLY_WASTAGE_SUMMARY_SQL,
    "wastage_calendar": ledger_sql.WASTAGE_CALENDAR_SQL,
    "zscore_outliers": ledger_sql.ZSCORE_OUTLIERS_SQL,
    "spend_by_period": ledger_sql.SPEND_BY_PERIOD_SQL,
    "duplicate_payments": ledger_sql.DUPLICATE_PAYMENTS_SQL,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, name, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same(getattr(dashboard, name)(spark, data_dir), JOBS[name], data_dir)


def test_duplicate_payments_brute_force(spark, small_dir):
    from collections import defaultdict

    rows = dashboard.cleaned_ledger(spark, small_dir).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r["day"], r["vendor"], r["unit"], r["amount"], r["bill_no"])].append(r["upload_id"])
    want = {k: (len(v), len(set(v))) for k, v in groups.items() if len(v) > 1}
    got = {
        (r["day"], r["vendor"], r["unit"], r["amount"], r["bill_no"]): (r["copies"], r["sheets"])
        for r in dashboard.duplicate_payments(spark, small_dir).collect()
    }
    assert got == want
