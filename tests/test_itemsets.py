import itertools
from fractions import Fraction
from itertools import combinations

import pytest

from spendlens.operators import baskets as bk
from spendlens.operators import itemsets as its


def _baskets(spark, rows):
    return spark.createDataFrame([(i, sorted(r)) for i, r in enumerate(rows)], "bid int, items array<string>")


FIXTURE = [["a", "b", "c"], ["a", "b", "c"], ["a", "b"], ["d"]]


def _sets(df):
    return {("".join(r["items"]), r["baskets"]) for r in df.collect()}


@pytest.mark.parametrize("method", ["fpgrowth", "apriori"])
def test_frequent_itemsets_fixture(spark, method):
    sets = its.frequent_itemsets(_baskets(spark, FIXTURE), 0.05, method)
    assert _sets(sets) == {("a", 3), ("b", 3), ("ab", 3), ("c", 2), ("ac", 2), ("bc", 2), ("abc", 2), ("d", 1)}


def test_closed_and_maximal(spark):
    sets = its.frequent_itemsets(_baskets(spark, FIXTURE), 0.05)
    assert {s for s, _ in _sets(its.closed_itemsets(sets))} == {"ab", "abc", "d"}
    assert {s for s, _ in _sets(its.maximal_itemsets(sets))} == {"abc", "d"}


def test_rules_fixture(spark):
    sets = its.frequent_itemsets(_baskets(spark, FIXTURE), 0.05)
    rules = its.association_rules(sets, 4, 0.6).collect()
    assert len(rules) == 12
    assert all(abs(r["lift"] - 4 / 3) < 1e-12 for r in rules)
    assert sum(1 for r in rules if len(r["consequents"]) == 2) == 3


def test_support_boundary_is_exact(spark):
    rows = [["x"]] * 7 + [["y"]] * 93
    sets = its.frequent_itemsets(_baskets(spark, rows), 0.07)
    assert ("x", 7) in _sets(sets)
    assert its.min_count(0.07, 100) == 7


def test_lift_boundary(spark):
    rows = [["a", "b"], ["a", "b"]]
    sets = its.frequent_itemsets(_baskets(spark, rows), 0.05)
    rules = its.association_rules(sets, 2, 0.6)
    assert its.strong_rules(rules, 2, 1.0).count() == 2
    assert its.strong_rules(rules, 2, 1.0, strict=True).count() == 0


def test_cooccurrence_fixture(spark):
    got = {(r["item_a"], r["item_b"]): r["baskets"] for r in bk.cooccurrence(_baskets(spark, FIXTURE), 10).collect()}
    assert got[("a", "a")] == 3 and got[("a", "c")] == 2 and got[("a", "d")] == 0
    assert len(got) == 16
    assert all(got[(x, y)] == got[(y, x)] for x, y in got)


def test_itemsets_against_brute_force(spark, small_dir):
    from spendlens.plans import mining

    b = mining.ledger_baskets(spark, small_dir)
    rows = [set(r["items"]) for r in b.collect()]
    n = len(rows)
    c = its.min_count(0.05, n)
    items = sorted({i for r in rows for i in r})
    expected = {}
    frontier = [()]
    while frontier:
        nxt = []
        for prefix in frontier:
            start = items.index(prefix[-1]) + 1 if prefix else 0
            for it in items[start:]:
                cand = prefix + (it,)
                cnt = sum(1 for r in rows if set(cand) <= r)
                if cnt >= c:
                    expected[cand] = cnt
                    nxt.append(cand)
        frontier = nxt
    for method in ("fpgrowth", "apriori"):
        got = {tuple(r["items"]): r["baskets"] for r in its.frequent_itemsets(b, 0.05, method).collect()}
        assert got == expected
    # Rules: every split, confidence decided on counts.
    sets = its.frequent_itemsets(b, 0.05)
    rules = {(tuple(r["antecedents"]), tuple(r["consequents"])) for r in its.association_rules(sets, n, 0.6).collect()}
    want = set()
    for s, cs in expected.items():
        for k in range(1, len(s)):
            for a in itertools.combinations(s, k):
                cons = tuple(x for x in s if x not in a)
                if Fraction(cs, expected[a]) >= Fraction(3, 5):
                    want.add((a, cons))
    assert rules == want


def test_rules_of_long_itemsets_match_brute_force(spark):
    baskets = [set("abcde")] * 6 + [set("abc")] * 2 + [set("ad")] * 3 + [set("e")]
    counts = {
        items: n for k in range(1, 6) for items in combinations("abcde", k)
        if (n := sum(b.issuperset(items) for b in baskets))
    }
    sets = spark.createDataFrame([(list(i), n) for i, n in counts.items()], "items array<string>, baskets bigint")
    want = {}
    for items, n in counts.items():
        for k in range(1, len(items)):
            for a in combinations(items, k):
                c = tuple(i for i in items if i not in a)
                if 10 * n >= 7 * counts[a]:
                    want[a, c] = n * len(baskets) / counts[a] / counts[c]
    got = its.association_rules(sets, len(baskets), 0.7).collect()
    assert {(tuple(r["antecedents"]), tuple(r["consequents"])): r["lift"] for r in got} == pytest.approx(want)
    assert len(got) == len(want)
