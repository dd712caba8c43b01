"""Reports and exports on a few payments, against values worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from spendlens.config import run_dir
from spendlens.operators import benford, communities, network, risk, spend, stats
from spendlens.operators.warehouse_load import build_star_schema
from spendlens.plans import dashboard, mining
from spendlens.sources.csv_files import parse_csv
from spendlens.sources.sheets import read_sheet_csv

# Made-up baskets of one unit: Milk and Rice on four days, Milk alone on one, Oil on five.
BASKETS = [["Milk", "Rice"]] * 4 + [["Milk"]] + [["Oil"]] * 5
#: antecedents, consequents, antecedent_support, consequent_support, support, confidence, lift,
#: leverage, conviction, zhang, jaccard, certainty, kulczynski
RULES = [
    (["Milk"], ["Rice"], 0.5, 0.4, 0.4, 0.8, 2.0, 0.2, 3.0, 1.0, 0.8, 2 / 3, 0.9),
    (["Rice"], ["Milk"], 0.4, 0.5, 0.4, 1.0, 2.0, 0.2, None, 0.2 / 0.24, 0.8, 1.0, 0.9),
]


@pytest.fixture(scope="module")
def data_dir(spark):
    """The baskets as uploaded sheets and as a warehouse."""
    out = run_dir(spark, "made-up-data")
    paid = [(day, vendor) for day, vendors in enumerate(BASKETS, 1) for vendor in vendors]
    tables = {
        "ledger_csv": ([(1, datetime.datetime(2025, 9, 1), f"2025-08-{d:02}", "10", v, "CDH-1", None, None) for d, v in paid],
                       "upload_id long, uploaded_at timestamp, date string, amount string, vendor string, classes string, "
                       "bill_no string, remarks string"),
        "dim_date": ([(d, datetime.date(2025, 8, d)) for d in range(1, 11)], "date_id long, full_date date"),
        "dim_vendor": ([(1, "MILK"), (2, "Rice (CDH-1)"), (3, "Oil")], "vendor_id long, vendor_name string"),
        "dim_mess_unit": ([(1, "CDH-1")], "mess_unit_id long, mess_unit_name string"),
        "vendor_aliases": ([("Nothing", "Else")], "alias string, canonical_name string"),
        "fact_expense": ([(k, d, {"Milk": 1, "Rice": 2, "Oil": 3}[v], 1) for k, (d, v) in enumerate(paid)],
                         "expense_id long, date_id long, vendor_id long, mess_unit_id long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/{name}.parquet")
    return out


def close(row, want):
    return all(a == b if not isinstance(b, float) else a == pytest.approx(b) for a, b in zip(row, want, strict=True))


def test_rule_metrics(spark, data_dir):
    found = sorted(map(tuple, mining.association_rules(spark, data_dir).collect()))
    assert len(found) == 2 and all(map(close, found, RULES))


def test_mining_reports(spark, data_dir):
    assert [tuple(r) for r in mining.mining_summary(spark, data_dir).collect()] == [(10, 4, 2, 2.0)]
    # Rice is always paid with Milk, so it is not closed; Milk and Rice by themselves are not maximal.
    assert [tuple(r) for r in mining.miner_agreement(spark, data_dir).collect()] == [(3, 2, True, True)]
    assert [tuple(r) for r in mining.rule_report(spark, data_dir).collect()] == [
        (1, "Milk", "Rice", "0.400", "80.000%", "2.000"), (2, "Rice", "Milk", "0.400", "100.000%", "2.000")]
    assert [tuple(r) for r in mining.rule_graph(spark, data_dir).collect()] == [("Milk", "Rice", 2.0), ("Rice", "Milk", 2.0)]


def test_exported_files(spark, data_dir, monkeypatch):
    out = run_dir(spark, "export-test")
    monkeypatch.setattr(mining, "run_dir", lambda spark, name: out)
    result = mining.association_rules_export(spark, data_dir).collect()
    assert [r["rank"] for r in result] == [1, 2] and all(close(tuple(r)[1:], want) for r, want in zip(result, RULES))
    text = spark.read.option("header", True).csv(f"{out}/rules_csv").orderBy("rank").collect()
    assert [(r["rank"], r["antecedents"], r["consequents"], r["lift"], r["conviction"]) for r in text] == [
        ("1", "Milk", "Rice", "2.0", text[0]["conviction"]), ("2", "Rice", "Milk", "2.0", None)]
    assert spark.read.parquet(f"{out}/rule_graph").count() == 2
    assert {tuple(r) for r in spark.read.parquet(f"{out}/item_frequency").select("item", "baskets").collect()} == {
        ("Milk", 5), ("Oil", 5), ("Rice", 4)}


def test_display_tables(spark):
    top = spark.createDataFrame([(1, datetime.date(2025, 8, 2), "Aug 2025", 150000, 250.04)],
                                "rank int, day date, month_label string, total int, index double")
    assert [tuple(r) for r in risk.risk_report(top).collect()] == [(1, "2025-08-02", "Aug 2025", "₹1.50L", "250.0")]
    amounts = spark.createDataFrame([(1.0,), (19.0,), (2.5,)], "amount double")
    report = {r.digit: tuple(r)[1:] for r in benford.benford_report(benford.benford_table(amounts)).collect()}
    assert report[1] == ("66.67%", "30.10%", "+36.56%") and report[9] == ("0.00%", "4.58%", "-4.58%") and len(report) == 9


def test_network_reports(spark):
    edges = spark.createDataFrame([("Milk", "CDH-1", 5), ("Milk", "CAFE", 1), ("Oil", "CDH-9", 3)], "vendor string, unit string, weight int")
    members = spark.createDataFrame(
        [("vendor", "Milk", 1, 0.5), ("mess", "CAFE", 1, 0.5), ("mess", "CDH-1", 1, 0.5), ("vendor", "CAFE", 2, 0.5), ("mess", "CDH-9", 2, 0.5)],
        "node_type string, node string, community_id int, modularity double")
    rows = [r.asDict() for r in network.community_summary(members).collect()]
    assert rows == [
        {"community_id": 1, "size": 3, "cdh1": 1, "cdh2": 0, "cafe": 1, "unknown": 0, "dominant": "CDH-1"},
        {"community_id": 2, "size": 2, "cdh1": 0, "cdh2": 0, "cafe": 0, "unknown": 0, "dominant": None}]  # a vendor is no unit
    assert [tuple(r) for r in network.network_summary(edges, members).collect()] == [(5, 3, 2, 0.5)]


def test_nodes_without_positive_spend_have_a_community(spark):
    edges = spark.createDataFrame([("A", "U", 5.0), ("B", "U", 0.0), ("B", "V", -2.0), ("C", "W", 1.0)], "vendor string, unit string, weight double")
    for method in ("greedy", "louvain"):
        found = {(r.node_type, r.node): r.community_id for r in communities.detect(edges, method).collect()}
        assert len(found) == 6 and found["vendor", "A"] == found["mess", "U"] and found["vendor", "C"] == found["mess", "W"]
        assert len(set(found.values())) == 4


def test_calendar_dimension(spark, data_dir):
    tables = build_star_schema(spark, dashboard.ledger(spark, data_dir), run_dir(spark, "star-test"))
    days = {r.full_date.day: (r.day, r.month, r.year, r.day_name, r.is_weekend) for r in tables["dim_date"].collect()}
    assert len(days) == 10 and days[1] == (1, 8, 2025, "Friday", False)
    assert days[2] == (2, 8, 2025, "Saturday", True) and days[3][3:] == ("Sunday", True) and days[4][3:] == ("Monday", False)


def test_equal_amounts_have_no_normality(spark):
    rows = [("U", "0.05")] * 3 + [("V", "0.05"), ("V", "0.06")] + [("W", "0.07")] * 6
    df = spark.createDataFrame(rows, "unit string, amount string").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    found = {r.unit: tuple(r)[1:] for r in stats.ks_normal(df).collect()}
    assert found["U"] == (3, None, None) and found["W"] == (6, None, None) and found["V"][1] > 0
    large = {r.unit: tuple(r)[1:] for r in stats.normality_test(df, switch=5).collect()}
    assert large["W"] == (6, "kolmogorov_smirnov", None, None, None)


def test_every_character_of_a_field_survives():
    for odd in ("\ue000", "\ue001\ue000", "\r"):
        assert parse_csv(f"date,amount,vendor\n2025-08-01,5,a{odd}b\rc\n")["lines"][0]["vendor"] == f"a{odd}b\rc"


def test_sheets_are_read_from_headed_files(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("Date , AMOUNT,vendor,mess\n2025-08-01,5,Milk,CAFE\n")
    rows = read_sheet_csv(spark, str(tmp_path)).collect()
    assert [(r["date"], r["amount"], r["classes"]) for r in rows] == [("2025-08-01", "5", "CAFE")]


@pytest.mark.parametrize("report", [spend.unit_share, spend.unit_month_matrix, network.network_edges])
def test_the_ledger_is_read_once(spark, report):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    schema = "unit string, vendor string, month date, amount long"
    rows = spark.range(1000).selectExpr("concat('u', id % 7) unit", "concat('v', id % 50) vendor", "DATE'2025-08-01' month", "id amount")
    assert report(rows.mapInArrow(count, schema)).collect() and read.value == 1000
