from collections import defaultdict

import pytest

from spendlens.llm import mixing


def plain_share(tree, budget, weights, path=()):
    """Divide a budget over a nested dict of token supplies by repeated proportional rounds."""
    def supply(node):
        return node if isinstance(node, (int, float)) else sum(
            supply(v) for k, v in node.items())

    if isinstance(tree, (int, float)):
        return {path: min(budget, tree)}
    given = {k: 0.0 for k in tree}
    left, open_ = min(budget, supply(tree)), set(tree)
    while left > 1e-9 and open_:
        total = sum(weights.get((*path, k), 1.0) for k in open_)
        part = {k: left * weights.get((*path, k), 1.0) / total for k in open_}
        for k in list(open_):
            take = min(part[k], supply(tree[k]) - given[k])
            given[k] += take
            left -= take
            if supply(tree[k]) - given[k] < 1e-9:
                open_.discard(k)
    out = {}
    for k, v in tree.items():
        out |= plain_share(v, given[k], weights, (*path, k))
    return out


def test_budgets_match_a_recursive_division(spark):
    tree = {"a": {"en": {"x": 10, "y": 500}, "fr": {"x": 40}}, "b": {"en": {"x": 30}}, "c": {"de": {"x": 900, "z": 5}}}
    weights = {("a",): 3.0, ("b",): 2.0, ("a", "en"): 0.5, ("c", "de", "z"): 4.0}
    leaves = [([a, b, c], n) for a, x in tree.items() for b, y in x.items() for c, n in y.items()]
    df = spark.createDataFrame(leaves, "path array<string>, tokens long")
    for budget in (60, 400, 1200, 9999):
        got = {tuple(r["path"]): r["budget"] for r in mixing.share_out(df, 3, budget, weights, 1).collect()}
        assert got == pytest.approx(plain_share(tree, budget, weights), abs=1e-6)
        assert sum(got.values()) == pytest.approx(min(budget, 1485))


def documents(spark):
    """Made-up documents: one source holds most of them; some have nulls, no text or a repeated id."""
    rows = [(i, "w " * (1 + i % 9), "en", "big" if i % 3 else f"s{i % 4}", "x") for i in range(3000)]
    rows += [(5000, None, None, None, "x"), (5001, "a b", None, None, "x"), (None, "c", "en", "s1", "x"), (1, "w w", "en", "big", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, path string")


LEVELS = {"lang": "lang", "source": "source"}


def test_leaves_reach_their_budget_within_a_document(spark):
    docs = documents(spark)
    rows = mixing.choose_documents(docs, LEVELS, {("en", "s0"): 50.0}, 0.7, 3).collect()
    assert len(rows) == docs.count()
    supply, taken, least = defaultdict(int), defaultdict(int), defaultdict(lambda: 9)
    for r in rows:
        k = (r["lang"], r["source"])
        supply[k] += r["n_tokens"]
        taken[k] += r["n_tokens"] * r["copies"]
        if r["n_tokens"]:
            least[k] = min(least[k], r["copies"])
            assert r["copies"] - 1 <= min(3, least[k])
        else:
            assert r["copies"] == 0
    tree = defaultdict(dict)
    for (a, b), n in supply.items():
        if n:
            tree[a][b] = 3.0 * n
    want = plain_share(dict(tree), 0.7 * sum(supply.values()), {("en", "s0"): 50.0})
    assert all(want[k] - 1e-6 <= taken[k] < want[k] + 10 for k in want)
    mixed = mixing.mixed_documents(docs, LEVELS, {("en", "s0"): 50.0}, 0.7, 3)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r["copies"] for r in rows)


def test_empty_and_excluded(spark):
    docs = documents(spark)
    assert mixing.choose_documents(docs.limit(0), LEVELS, {}).count() == 0
    left = mixing.mixed_documents(docs, LEVELS, {("en", "big"): 0.0}, 0.5, 1)
    assert left.where("source = 'big'").count() == 0 and left.count() > 0
