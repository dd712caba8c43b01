import pytest

from spendlens.plans import audit, audit_sql, mining, mining_sql, network
from tests.oracle import assert_same

JOBS = {
    (audit, "moments"): audit_sql.MOMENTS_SQL,
    (audit, "quartiles"): audit_sql.QUARTILES_SQL,
    (audit, "modal_amount"): audit_sql.MODAL_AMOUNT_SQL,
    (audit, "shape_stats"): audit_sql.SHAPE_STATS_SQL,
    (audit, "summary_stats_by_unit"): audit_sql.SUMMARY_STATS_BY_UNIT_SQL,
    (audit, "amount_histogram"): audit_sql.AMOUNT_HISTOGRAM_SQL,
    (audit, "log_amount_histogram"): audit_sql.LOG_AMOUNT_HISTOGRAM_SQL,
    (audit, "box_summary"): audit_sql.BOX_SUMMARY_SQL,
    (audit, "iqr_outliers"): audit_sql.IQR_OUTLIERS_SQL,
    (audit, "amount_ecdf"): audit_sql.AMOUNT_ECDF_SQL,
    (audit, "benford_table"): audit_sql.BENFORD_TABLE_SQL,
    (audit, "benford_test"): audit_sql.BENFORD_TEST_SQL,
    (audit, "benford_by_vendor"): audit_sql.BENFORD_BY_VENDOR_SQL,
    (audit, "benford_warehouse_table"): audit_sql.BENFORD_WAREHOUSE_TABLE_SQL,
    (audit, "benford_warehouse_test"): audit_sql.BENFORD_WAREHOUSE_TEST_SQL,
    (mining, "baskets"): mining_sql.BASKETS_SQL,
    (mining, "basket_stats"): mining_sql.BASKET_STATS_SQL,
    (mining, "basket_item_matrix"): mining_sql.BASKET_ITEM_MATRIX_SQL,
    (mining, "item_frequency"): mining_sql.ITEM_FREQUENCY_SQL,
    (mining, "cooccurrence_matrix"): mining_sql.COOCCURRENCE_MATRIX_SQL,
    (network, "network_edges"): mining_sql.NETWORK_EDGES_SQL,
    (network, "network_nodes"): mining_sql.NETWORK_NODES_SQL,
    (network, "weighted_degree"): mining_sql.WEIGHTED_DEGREE_SQL,
    (network, "degree_centrality"): mining_sql.DEGREE_CENTRALITY_SQL,
    (network, "vendor_network_report"): mining_sql.VENDOR_NETWORK_REPORT_SQL,
}


@pytest.mark.parametrize("key", sorted(JOBS, key=lambda k: k[1]), ids=lambda k: k[1])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, key, which):
    module, name = key
    data_dir = small_dir if which == "small" else odd_dir
    assert_same(getattr(module, name)(spark, data_dir), JOBS[key], data_dir, digits=8)
