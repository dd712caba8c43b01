import hashlib
import re
from collections import defaultdict

from spendlens.llm.exact_duplicates import exact_duplicates, without_copies

SPACE = re.compile(r"[\x20\x09-\x0D]")

# Made-up texts for the test: copies that differ in white space, equal openings, empties.
LONG = "abcdefghij" * 60
ROWS = [
    (5, "a b c"), (3, "abc"), (9, "a\tb\nc "), (4, "abd"), (1, None), (2, ""), (8, "  "), (7, "a bc"),
    (10, LONG + "x"), (11, LONG + "y"), (12, LONG + " x"), (13, LONG + "x"), (20, "only one"), (None, "abc"),
    (21, "\U0001f600 日"), (22, "\U0001f600日"),
] + [(100 + i, "hot text") for i in range(500)]


def brute(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[SPACE.sub("", t or "")].append((-len(t or ""), i is None, i))
    out = []
    for solid, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        sha = hashlib.sha256(solid.encode()).hexdigest()
        out += [(i, keep, len(members), i == keep, sha) for _, _, i in members]
    return sorted(out, key=str)


def test_groups_match_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "z") for i, t in ROWS], "doc_id long, text string, keep_id string")
    for bits in (22, 6):
        got = exact_duplicates(docs, digests_for_all=True, bits=bits).collect()
        assert sorted(map(tuple, got), key=str) == brute(ROWS)


def test_dropping_copies_keeps_columns(spark):
    docs = spark.createDataFrame([(i, t, "z") for i, t in ROWS if i], "doc_id long, text string, keep_id string")
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.collect()) == sorted(r[0] for r in brute([r for r in ROWS if r[0]]) if r[3])
    assert without_copies(docs.limit(0)).count() == 0


def test_one_row_of_each_text_stays(spark):
    # Made-up rows: repeated whole, one id with two texts, no id at all.
    rows = [(1, "a"), (1, "a"), (1, "only here"), (2, "a"), (2, "b"), (None, "c"), (None, "c"), (None, "b"), (None, None), (4, None), (5, "z"), (5, "z")]
    kept = without_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, "a"), (1, "only here"), (2, "b"), (None, "c"), (4, None), (5, "z")], key=str)
