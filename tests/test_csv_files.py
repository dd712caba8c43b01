"""Uploaded CSV files: parsing, the ledger made from them and the report on each.  All files are made up for the test."""

import datetime as dt

from spendlens.plans import dashboard
from spendlens.sources.csv_files import parse_csv

FILES = {
    1: '\ufeff Date ,AMOUNT,Vendor,unit,classes\r\n2025-08-01,"1000.50","Milk\r\n""A"" Co",kg,cdh-1\r\n\r\n2025-08-02,5\r\n',
    2: "amount,date\n7,2025-08-01\n7,2025-08-01\nx,2025-08-01\n",
    3: None,
    4: "\n\r\n",
    5: 'date,amount\n2025-08-01,"5\n',
    6: "date,amount\n2025-08-01,5,6\n",
    7: "vendor,unit\na,b\n",
    8: "date,amount",
    9: "date,amount,mess\n2025-08-01,3,\n",
}


def test_parsing():
    assert parse_csv(FILES[1])["lines"] == [
        {"date": "2025-08-01", "amount": "1000.50", "vendor": 'Milk\r\n"A" Co', "classes": "cdh-1"},
        {"date": "2025-08-02", "amount": "5"}]
    assert [parse_csv(FILES[k])["status"] for k in FILES] == [
        "ok", "ok", "no_data", "no_data", "parse_error", "parse_error", "missing_columns", "ok", "ok"]
    assert parse_csv("date,date,amount\na,b,c\rd")["lines"] == [{"date": "a", "amount": "c\rd"}]
    assert len(parse_csv(f"date,amount\n{'9' * 200_000},1")["lines"]) == 1


def test_ledger_and_report(spark, tmp_path):
    rows = [(k, dt.datetime(2025, 8, 3), "f.csv", text) for k, text in FILES.items()]
    spark.createDataFrame(rows, "file_id long, uploaded_at timestamp, file_name string, content string").write.parquet(
        f"{tmp_path}/csv_files.parquet")
    ledger = dashboard.csv_files_ingest(spark, str(tmp_path)).collect()
    assert sorted((r["file_id"], float(r["amount"]), r["unit"]) for r in ledger) == [
        (1, 5.0, "UNCATEGORIZED"), (1, 1000.5, "CDH-1"), (2, 7.0, "UNCATEGORIZED"), (2, 7.0, "UNCATEGORIZED"), (9, 3.0, "UNCATEGORIZED")]
    report = {r["file_id"]: tuple(r)[1:] for r in dashboard.csv_file_report(spark, str(tmp_path)).collect()}
    assert report == {
        1: ("ok", [], 2, 0, 2, 2), 2: ("ok", [], 2, 1, 1, 1), 3: ("no_data", [], None, None, None, None),
        4: ("no_data", [], None, None, None, None), 5: ("parse_error", [], None, None, None, None),
        6: ("parse_error", [], None, None, None, None), 7: ("missing_columns", ["amount", "date"], None, None, None, None),
        8: ("ok", [], 0, 0, 0, 0), 9: ("ok", [], 1, 0, 1, 1)}
