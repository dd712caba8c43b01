import pytest

from spendlens.plans import warehouse, warehouse_sql
from tests.oracle import assert_same

JOBS = {
    "star_join_ledger": warehouse_sql.STAR_JOIN_LEDGER_SQL,
    "warehouse_ledger_extract": warehouse_sql.WAREHOUSE_LEDGER_EXTRACT_SQL,
    "warehouse_daily_totals": warehouse_sql.WAREHOUSE_DAILY_TOTALS_SQL,
    "monthly_wastage_report": warehouse_sql.MONTHLY_WASTAGE_REPORT_SQL,
    "group_mean_payment": warehouse_sql.GROUP_MEAN_PAYMENT_SQL,
    "group_wastage": warehouse_sql.GROUP_WASTAGE_SQL,
    "unit_group_map": warehouse_sql.UNIT_GROUP_MAP_SQL,
    "unit_name_map": warehouse_sql.UNIT_NAME_MAP_SQL,
    "vendor_canonical_map": warehouse_sql.VENDOR_CANONICAL_MAP_SQL,
    "integrity_check": warehouse_sql.INTEGRITY_CHECK_SQL,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, name, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same(getattr(warehouse, name)(spark, data_dir), JOBS[name], data_dir)
