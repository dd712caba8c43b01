"""The spend forecast against values worked out by hand and against a plain guess."""

import datetime
from collections import defaultdict
from decimal import Decimal

import pytest

from spendlens.operators.forecast import spend_forecast
from spendlens.plans import dashboard, reviews

DAY = datetime.timedelta(days=1)
NOVEMBER = datetime.date(2025, 11, 1)


def made_up(spark, rows):
    """Payments made up for a test, as (days before the month, unit, amount)."""
    return spark.createDataFrame([(NOVEMBER - k * DAY, u, Decimal(a)) for k, u, a in rows], "day date, unit string, amount decimal(18,2)")


def test_level_and_shape(spark):
    # "A" pays 7 on each of the last 91 days but nothing on Saturdays; "old" stopped long ago.
    rows = [(k, "A", 7) for k in range(1, 92) if (NOVEMBER - k * DAY).weekday() != 5] + [(200, "old", 5), (-3, "new", 5), (-3, "A", 900)]
    found = {(r.unit, r.day): r.forecast for r in spend_forecast(made_up(spark, rows), NOVEMBER).collect()}
    assert set(found) == {(u, NOVEMBER + k * DAY) for u in ("A", "old") for k in range(30)}
    for (unit, day), value in found.items():
        assert value == pytest.approx(0 if unit == "old" or day.weekday() == 5 else 7)


def test_short_and_empty_ledgers(spark):
    short = [r.forecast for r in spend_forecast(made_up(spark, [(1, "A", 4), (1, "A", 4), (2, "A", 8)]), NOVEMBER).collect()]
    assert len(short) == 30 and set(short) == {8.0}
    old = [r.forecast for r in spend_forecast(made_up(spark, [(99, "A", 4)]), NOVEMBER).collect()]
    assert old == [0.0] * 30
    assert spend_forecast(made_up(spark, [(-1, "A", 4)]), NOVEMBER).count() == 0


@pytest.mark.parametrize("month", [10, 11, 12])
def test_better_than_the_same_weekdays_of_four_weeks(spark, small_dir, month):
    start = datetime.date(2025, month, 1)
    paid = defaultdict(float)
    for r in dashboard.ledger(spark, small_dir).select("unit", "day", "amount").collect():
        paid[r.unit, r.day] += float(r.amount)
    rows = reviews.spend_forecast(spark, small_dir, start).collect()
    assert {r.unit for r in rows} == {u for u, d in paid if d < start}
    error = guess_error = 0.0
    for r in rows:
        same = [start - k * DAY for k in range(1, 29) if (start - k * DAY).weekday() == r.day.weekday()]
        guess = sum(paid.get((r.unit, d), 0) for d in same) / 4
        true = paid.get((r.unit, r.day), 0)
        error, guess_error = error + (r.forecast - true) ** 2, guess_error + (guess - true) ** 2
    assert error <= guess_error
