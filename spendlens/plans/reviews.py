"""Jobs that compare, follow and explain payments over time.

They answer what someone who reviews the books asks: what do the sheets and the
warehouse disagree on, which bills were paid again, where did supply pause, and when
did a unit's spending change.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlens.config import run_dir
from spendlens.operators import activity, forecast, reconcile, sequences, shifts, spans
from spendlens.operators import warehouse as wh
from spendlens.plans.dashboard import ledger
from spendlens.plans.warehouse import star_join_ledger, warehouse_ledger_extract
from spendlens.sources.tables import VENDOR_ALIASES, read_table


def _ledger_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.ledger_payments(ledger(spark, data_dir), read_table(spark, data_dir, VENDOR_ALIASES))


def _warehouse_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.warehouse_payments(warehouse_ledger_extract(spark, data_dir), read_table(spark, data_dir, VENDOR_ALIASES))


def ledger_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that the uploaded ledger and the warehouse do not hold equally often."""
    return reconcile.reconcile(_ledger_payments(spark, data_dir), _warehouse_payments(spark, data_dir))


def previous_vendor_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the uploaded ledger last paid the vendor of each warehouse payment, and how much."""
    return reconcile.previous_payment(_warehouse_payments(spark, data_dir), _ledger_payments(spark, data_dir))


def bills_paid_again(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor bills paid under more than one day, unit or amount."""
    return reconcile.bills_paid_again(_ledger_payments(spark, data_dir))


def spend_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a unit's level of spending changed for good."""
    return shifts.spend_shifts(ledger(spark, data_dir))


def payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest silence between each vendor and unit."""
    return activity.payment_gaps(ledger(spark, data_dir))


def active_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vendors each unit paid within the last 30 days, wherever that number changes."""
    return activity.active_suppliers(ledger(spark, data_dir), days=30)


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse spend by every combination of month, unit and vendor, with all subtotals."""
    return wh.spend_cube(star_join_ledger(spark, data_dir))


def vendor_span_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many vendors were paid in any span of months; stores one summary per month."""
    folder = f"{run_dir(spark, 'vendor-months')}/summaries"
    spans.store_months(ledger(spark, data_dir), folder)
    return spans.vendors_in_spans(spans.read_months(spark, folder))


def vendor_payment_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendors that units tend to pay in a certain order within a week."""
    return sequences.frequent_sequences(sequences.unit_weeks(ledger(spark, data_dir)), min_support=0.05)


def spend_forecast(spark: SparkSession, data_dir: str, month: date = date(2025, 11, 1)) -> DataFrame:
    """What each unit can expect to spend on every day of a month, from the payments before it."""
    return forecast.spend_forecast(ledger(spark, data_dir), month)
