"""Comparing and following payments, each against a plain version of the same question."""

import datetime
import itertools
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.config import run_dir
from spendlens.operators import activity, reconcile, sequences, shifts, spans
from spendlens.operators import warehouse as wh
from spendlens.plans import dashboard, reviews, warehouse

DAY = datetime.timedelta(days=1)
START = datetime.date(2025, 8, 1)


@pytest.fixture(scope="module")
def odd_ledger(spark, odd_dir):
    """The ledger cleaned from sheets with nulls and repeated rows."""
    return dashboard.ledger(spark, odd_dir).select("day", "vendor", "vendor_clean", "unit", "amount", "bill_no").cache()


@pytest.fixture(scope="module")
def ledger_rows(odd_ledger):
    return odd_ledger.collect()


def made_up_ledger(spark, rows):
    """Payments made up for a test, as (day number, vendor, unit, amount)."""
    return spark.createDataFrame([(START + k * DAY, v, v, u, Decimal(a), None) for k, v, u, a in rows],
                                 "day date, vendor string, vendor_clean string, unit string, amount decimal(18,2), bill_no string")


def test_reconciliation_balances_copies(spark, odd_dir, odd_ledger):
    ledger, extract = reviews._ledger_payments(spark, odd_dir), reviews._warehouse_payments(spark, odd_dir)
    left, right = (Counter((r.day, r.vendor, r.unit, r.amount) for r in df.collect()) for df in (ledger, extract))
    rows = reviews.ledger_warehouse_reconciliation(spark, odd_dir).collect()
    assert {tuple(r) for r in rows} == {
        (*key, left[key], right[key], key[3] * (left[key] - right[key])) for key in left | right if left[key] != right[key]}
    total = warehouse.warehouse_ledger_extract(spark, odd_dir).agg(F.sum("amount")).first()[0]
    assert sum(r.difference for r in rows) == odd_ledger.agg(F.sum("amount")).first()[0] - total
    # The same payments on both sides leave nothing to report.
    both = ledger.select("day", "vendor", "unit", "amount")
    assert reconcile.reconcile(both, both).count() == 0


def test_names_are_comparable(spark):
    rows = spark.createDataFrame([(" sunrise-vegitables (CDH-1) ",), ("Old Name",), ("CDH-2",), ("OLD  name",)], "vendor string")
    aliases = spark.createDataFrame([("Old Name", "New Cafe-1 Name")], "alias string, canonical_name string")
    assert sorted(r[0] for r in reconcile.comparable(rows, aliases).collect()) == ["", "New Name", "New Name", "Sunrise Vegetables"]


def test_previous_payment(spark, odd_dir):
    paid = defaultdict(lambda: defaultdict(Decimal))
    for r in reviews._ledger_payments(spark, odd_dir).collect():
        paid[r.vendor][r.day] += r.amount
    want = []
    for r in reviews._warehouse_payments(spark, odd_dir).collect():
        last = max((d for d in paid[r.vendor] if d < r.day), default=None)
        want.append((r.expense_id, r.day, r.vendor, r.amount, last, last and paid[r.vendor][last], last and (r.day - last).days))
    got = [tuple(r) for r in reviews.previous_vendor_payment(spark, odd_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert len(got) == warehouse.warehouse_ledger_extract(spark, odd_dir).count() and any(r[4] for r in got)


def test_bills_paid_again(spark):
    # Made-up bills: one sent twice, one paid in two units, one without a vendor.
    rows = [(1, "A", "U", 5, " b1 "), (1, "A", "U", 5, "B1"), (2, "A", "V", 7, "b1"), (1, "A", "U", 5, "b2"), (1, "A", "U", 5, "b2"),
            (1, "B", "U", 5, "b1"), (1, "", "U", 1, "b3"), (2, "", "U", 1, "b3"), (1, "Unknown", "U", 1, "b4"), (2, "Unknown", "U", 1, "b4"),
            (1, "A", "U", 1, None), (2, "A", "U", 1, None), (1, "A", "U", 1, " "), (2, "A", "U", 1, " ")]
    ledger = spark.createDataFrame([(START + k * DAY, v, u, Decimal(a), b) for k, v, u, a, b in rows],
                                   "day date, vendor string, unit string, amount decimal(18,2), bill_no string")
    assert [tuple(r) for r in reconcile.bills_paid_again(ledger).collect()] == [
        ("A", "B1", 2, 2, START + DAY, START + 2 * DAY, Decimal(12))]


def test_payment_gaps(odd_ledger, ledger_rows):
    days = defaultdict(set)
    for r in ledger_rows:
        days[r.vendor_clean, r.unit].add(r.day)
    want = set()
    for pair, found in days.items():
        found = sorted(found)
        gaps = [((b - a).days, a, b) for a, b in itertools.pairwise(found)]
        want.add((*pair, len(found), *(max(gaps, key=lambda g: (g[0], -g[1].toordinal())) if gaps else (None,) * 3)))
    assert {tuple(r) for r in activity.payment_gaps(odd_ledger).collect()} == want


@pytest.mark.parametrize("days", [1, 30])
def test_active_suppliers(odd_ledger, ledger_rows, days):
    active = defaultdict(set)
    for r in ledger_rows:
        for k in range(days):
            active[r.unit, r.day + k * DAY].add(r.vendor_clean)
    want = set()
    for unit, day in {(u, d + k * DAY) for u, d in active for k in (0, 1)}:
        now, before = (len(active.get((unit, d), ())) for d in (day, day - DAY))
        if now != before:
            want.add((unit, day, now))
    assert {tuple(r) for r in activity.active_suppliers(odd_ledger, days).collect()} == want


def test_spend_cube(spark, odd_dir):
    rows = warehouse.star_join_ledger(spark, odd_dir).collect()
    want = defaultdict(lambda: [0, None])
    for r in rows:
        values = (r.full_date and r.full_date.replace(day=1), r.mess_unit_name, r.vendor_name)
        for chosen in itertools.product((True, False), repeat=3):
            level = ",".join(n for n, c in zip(("month", "unit", "vendor"), chosen) if c) or "all"
            cell = want[level, *(v if c else None for v, c in zip(values, chosen))]
            cell[0] += 1
            if r.amount is not None:
                cell[1] = (cell[1] or 0) + r.amount
    got = [tuple(r) for r in reviews.spend_cube(spark, odd_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == {(*k, *v) for k, v in want.items()}
    assert wh.spend_cube(warehouse.star_join_ledger(spark, odd_dir).limit(0)).count() == 0


def cheapest_cut(y, min_run, price):
    """Every way to cut the series, compared one by one."""
    n = len(y)
    v = sum((a - b) ** 2 for a, b in itertools.pairwise(y)) / (2 * (n - 1)) if n > 1 else 0
    best = None
    for k in range(max(1, n // min_run)):
        for cuts in itertools.combinations(range(1, n), k):
            runs = [y[a:b] for a, b in itertools.pairwise((0, *cuts, n))]
            if any(len(r) < min_run for r in runs) and k:
                continue
            cost = sum(sum((x - sum(r) / len(r)) ** 2 for x in r) for r in runs) + k * price * v * math.log(n)
            found = (round(cost, 6), k, cuts)
            best = min(best, found) if best else found
    return list(best[2])


def test_level_shifts_match_all_cuts():
    rng = random.Random(7)
    found = 0
    for _ in range(150):
        n = rng.randint(1, 13)
        levels = [rng.choice([0, 10, 40]) for _ in range(4)]
        y = [levels[i * 4 // n] + rng.choice([0, 0, 1, 3]) for i in range(n)]
        for min_run in (2, 3):
            got = shifts.level_shifts(np.array(y, float), min_run, 1.0)
            assert got == cheapest_cut(y, min_run, 1.0), y
            found += len(got)
    assert found > 50


def test_spend_shifts(spark):
    rows = [(k, "V", "flat", "0.1") for k in range(60)] + [(k, "V", "flat", "0.2") for k in range(60)]
    rows += [(k, "V", "step", str(100 + k % 3 + (900 if k >= 40 else 0))) for k in range(80) if k % 7]
    rows += [(k, "V", "spike", str(100 + k % 3 + (900 if k == 40 else 0))) for k in range(80)] + [(1, "V", "single", "5")]
    found = shifts.spend_shifts(made_up_ledger(spark, rows)).collect()
    assert [(r.unit, r.day) for r in found] == [("step", START + 40 * DAY)]
    assert 100 < found[0].mean_before < 102 and 1000 < found[0].mean_after < 1002
    tenfold = made_up_ledger(spark, [(k, v, u, str(Decimal(a) * 10)) for k, v, u, a in rows])
    assert [(r.unit, r.day) for r in shifts.spend_shifts(tenfold).collect()] == [("step", START + 40 * DAY)]


def test_vendors_in_spans(spark):
    rng = random.Random(8)
    rows = [(rng.randrange(120), f"vendor {rng.randrange(3000)}", "U", "1") for _ in range(6000)] + [(0, "vendor 1", "U", "1")] * 50
    ledger = made_up_ledger(spark, rows)
    folder = run_dir(spark, "span-test")
    late = F.col("day") >= "2025-10-01"
    spans.store_months(ledger.where(~late), folder)
    before = {tuple(r) for r in spans.vendors_in_spans(spans.read_months(spark, folder)).collect()}
    spans.store_months(ledger.where(late), folder)  # reads the new months only
    after = {tuple(r) for r in spans.vendors_in_spans(spans.read_months(spark, folder)).collect()}
    assert before < after and len(after) == 10
    for first, last, estimate in after:
        exact = len({v for k, v, _, _ in rows if first <= (START + k * DAY).replace(day=1) <= last})
        assert abs(estimate - exact) <= math.ceil(0.05 * exact)


def test_vendor_sequences(spark):
    rng = random.Random(9)
    rows = [(k, rng.choice("aaabbcd"), rng.choice("UVW"), "1") for k in range(70) for _ in range(rng.randrange(5))]
    steps = sequences.unit_weeks(made_up_ledger(spark, rows * 2))
    weeks = defaultdict(lambda: defaultdict(set))
    for r in steps.collect():
        weeks[r.unit, r.week][r.day].add(r.vendor)
    held = Counter()
    for days in weeks.values():
        ordered = [sorted(days[d]) for d in sorted(days)]
        held.update({p for k in range(2, 8) for chosen in itertools.combinations(ordered, k) for p in itertools.product(*chosen)})
    for support in (0.05, 0.3):
        least = math.ceil(round(support * len(weeks), 9))
        got = {(tuple(r.vendors), r.sequences, r.support) for r in sequences.frequent_sequences(steps, support).collect()}
        assert got == {(p, n, n / len(weeks)) for p, n in held.items() if n >= least} and got
    assert sequences.frequent_sequences(steps.limit(0)).count() == 0


def test_patterns_grow_without_grouping_occurrences(spark):
    found = spark.sql("SELECT 'U' unit, DATE'2025-08-04' week, array('a') vendors, 2 done")
    # Days as bits from Monday: b on Monday, Thursday and Friday, c on Tuesday only, d on Sunday.
    steps = spark.sql("SELECT 'U' unit, DATE'2025-08-04' week, * FROM VALUES ('b', 25), ('c', 2), ('d', 64) s(vendor, days)")
    longer = sequences.continued(found, steps)
    assert sorted((r.vendors, r.done) for r in longer.collect()) == [(["a", "b"], 8), (["a", "d"], 64)]
    assert "Aggregate" not in longer._jdf.queryExecution().executedPlan().toString()
