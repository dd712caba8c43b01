"""Streams over restarts: each must end where a batch run over all sheets ends."""

import datetime
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spendlens.config import run_dir
from spendlens.plans import dashboard, streams
from spendlens.streaming import ingest


def test_running_totals_match_the_batch_result(spark, small_dir, monkeypatch):
    monkeypatch.setattr(ingest, "BATCHES_PER_SNAPSHOT", 3)
    root = run_dir(spark, "totals-test")
    sheets = spark.read.parquet(f"{small_dir}/ledger_csv.parquet")
    for part in range(2):  # the stream stops in between and resumes
        sheets.where(F.col("upload_id") % 2 == part).repartition(4, "upload_id").write.mode("append").parquet(f"{root}/landing")
        ingest.run(ingest.start_daily_unit_totals(spark, f"{root}/landing", f"{root}/totals", f"{root}/checkpoints"))
    want = dashboard.ledger(spark, small_dir).groupBy("day", "unit").agg(F.sum("amount"), F.count("*"))
    assert set(map(tuple, ingest.current_totals(spark, f"{root}/totals").collect())) == set(map(tuple, want.collect()))
    # Only the batches since the last snapshot are read.
    newest = spark.read.parquet(f"{root}/totals").agg(F.max("batch_id")).first()[0]
    assert newest >= 6
    assert ingest._versions(spark, f"{root}/totals", newest + 1).agg(F.min("batch_id")).first()[0] == newest // 3 * 3


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_streams_match_batch_after_restart(spark, small_dir):
    batch = dashboard.ledger(spark, small_dir)
    streamed = streams.ledger_stream_ingest(spark, small_dir)
    assert same_rows(streamed, batch.select(*streamed.columns))
    totals = batch.groupBy("day", "unit").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("payments"))
    assert same_rows(streams.stream_daily_unit_totals(spark, small_dir), totals)


LINE = ("day", "vendor", "unit", "amount", "bill_no")


def without_repeats(rows, days):
    """Each line held against every arrival of an equal one."""
    arrivals = defaultdict(set)
    for r in rows:
        arrivals[tuple(r[c] for c in LINE)].add((r.uploaded_at, r.upload_id))
    reach = datetime.timedelta(days=days)
    return [r for r in rows if not any(
        upload != r.upload_id and (at, upload) < (r.uploaded_at, r.upload_id) and at >= r.uploaded_at - reach
        for at, upload in arrivals[tuple(r[c] for c in LINE)])]


@pytest.mark.parametrize("cuts", [[], [20], [5, 6, 30, 31]])
def test_repeats_are_found_however_the_stream_is_cut(spark, cuts):
    # Made-up sheets, one every two days: a few payments that come again, some twice in a sheet.
    start = datetime.datetime(2025, 8, 1, 12, tzinfo=datetime.UTC)
    rows = [(k, start + datetime.timedelta(days=2 * k), "2025-07-0" + str(1 + (k * j) % 3), str(10 + (k * j) % 5), "Milk", "CDH-1",
             None if j % 2 else "b", None) for k in range(40) for j in (1, 2, 3, 3)]
    rows += [(50, start + datetime.timedelta(days=78), "not a date", "5", "Milk", "CDH-1", None, None)]
    sheets = spark.createDataFrame(rows, ingest.SHEET_SCHEMA)
    root = run_dir(spark, "repeats-test")
    for low, high in zip([0, *cuts], [*cuts, 99]):
        sheets.where(F.col("upload_id").between(low, high - 1)).repartition(3, "upload_id").write.mode("append").parquet(f"{root}/landing")
        ingest.run(ingest.start_ledger_without_repeats(spark, f"{root}/landing", root, f"{root}/checkpoints", days=7))
    cleaned = dashboard.ledger_ops.clean_ledger(sheets).select(*streams.REPEAT_COLUMNS)
    want = without_repeats(cleaned.collect(), 7)
    got = ingest.read_ledger(spark, f"{root}/ledger").select(*streams.REPEAT_COLUMNS).collect()
    assert sorted(map(str, got)) == sorted(map(str, want)) and 0 < len(want) < 160
    assert ingest.read_ledger(spark, f"{root}/repeats").count() == 160 - len(want)


def test_repeats_in_uploaded_sheets(spark, odd_dir):
    want = without_repeats(dashboard.ledger(spark, odd_dir).select(*streams.REPEAT_COLUMNS).collect(), 30)
    assert sorted(map(str, streams.stream_ledger_without_repeats(spark, odd_dir).collect())) == sorted(map(str, want))
