"""Alias proposals against a plain reading of the three changes."""

from itertools import combinations

from spendlens.operators.aliases import alias_candidates, one_change_apart

TARGETS = ["amul dairy", "fresh fruit mart", "shree", "3m shop", "a b", "store 12", "x", "ram ram", "café noir"]


def changed(name, typed="abcdefghijklmnopqrstuvwxyzé"):
    """Everything that one change makes of a name of a few letters."""
    words, out = name.split(" "), set()
    for k, word in enumerate(words):
        out.add(" ".join(words[:k] + words[k + 1:]))
        letters = [c for c in word if c.isalpha()]
        for n in range(len(letters)):
            for rest in combinations(letters[1:], n):
                out.add(" ".join(words[:k] + ["".join(letters[:1] + list(rest))] + words[k + 1:]))
    for k in range(len(name) + 1):
        out |= {name[:k] + c + name[k:] for c in typed}
        if name[k:k + 1].isalpha():
            out |= {name[:k] + c + name[k + 1:] for c in ("", *typed)}
    return out - {name, ""}


def test_one_change_apart(spark):
    every = {t: changed(t) for t in TARGETS}
    wrong = {"store 13", "store 1", "amul diary", "yaD amul", "hree s", "a b c", "amul dairy 1"}
    keys = {k for t in TARGETS for k in changed(t, "amzé") if k == k.strip() and "  " not in k} | wrong
    want = {(t, k) for t, made in every.items() for k in made & keys}
    got = one_change_apart(
        spark.createDataFrame([(t,) for t in TARGETS], "target string"), spark.createDataFrame([(k,) for k in keys], "key string")
    )
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and {r for r in rows if r[0] != r[1]} == want


def test_candidates(spark):
    ledger = spark.createDataFrame(
        [("Amul Dairy Cdh 1",), ("Amul Dairy Cdh 1",), ("Amul Dairy",), ("Amul Dary",), ("Amul D",), ("Old Name",), ("Other",), ("Cdh 1",)],
        "vendor_clean string",
    )
    vendors = spark.sql("SELECT * FROM VALUES (2L, 'AMUL-DAIRY'), (1L, 'Amul Dairy (CDH-2)'), (3L, 'old nam'), (4L, NULL) v(vendor_id, vendor_name)")
    aliases = spark.sql("SELECT 'Old Name' alias, 'x' canonical_name")
    got = {tuple(r) for r in alias_candidates(ledger, vendors, aliases).collect()}
    name = "Amul Dairy (CDH-2)"
    assert got == {("Amul Dairy Cdh 1", name, 2), ("Amul Dairy", name, 1), ("Amul Dary", name, 1), ("Amul D", name, 1)}
