import re
from collections import Counter

from pyspark.sql import functions as F

from spendlens.llm import quality_rules as q

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts for the test.
TEXTS = [
    None, "", " \t\n", "one", "a b c", "a b c a b c", "a a a a a", "x y z\nx y z\n\n \nq x y z",
    "same line\nsame line\nsame line ", "#tag <b> 50% & more $ *|*", "café 日本語 \U0001f600 ok",
    "no break space here", "tab\tand\x0bvertical\x0cfeed\rreturn", "w " * 5000, "u%d " * 3 % (1, 2, 3),
    " ".join(f"w{i % 37}" for i in range(900)), " ".join(f"v{i}" for i in range(3000)),
]


def brute(text):
    text = text or ""
    w = WORD.findall(text)
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    often = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_match_a_plain_reading(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r[0]: tuple(r[1])[:5] for r in df.select("doc_id", q.text_counts(F.col("text"))).collect()}
    assert got == {i: brute(t) for i, t in enumerate(TEXTS)}


def documents(spark):
    """Made-up documents: clean prose, symbol noise and shouting, with null and odd rows."""
    good = [(i, " ".join(f"word{(i * 31 + k * 17) % 997}" for k in range(60 + i % 40)), 1) for i in range(240)]
    noisy = [(1000 + i, " ".join(f"w{(i + k * 13) % 811}###" for k in range(70)), 0) for i in range(60)]
    loud = [(2000 + i, " ".join(f"W{(i + k * 11) % 811}!!" for k in range(70)), 0) for i in range(60)]
    rows = good + noisy + loud
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, "short", "x"), (9999, None, "x")],
                                 "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(i, g) for i, _, g in rows if i % 5] + [(None, 1), (7, None), (11, 1)],
                                   "doc_id long, quality int")
    return docs, labels, rows


def test_learned_rules_separate_held_out_documents(spark):
    docs, labels, rows = documents(spark)
    out = {r["doc_id"]: r for r in q.judge_documents(docs, labels).collect()}
    assert len(out) == len(rows) + 2
    assert all(out[i]["kept"] == bool(good) for i, _, good in rows)
    assert out[9999]["base_failed"] and not out[9999]["kept"]


def test_filter_keeps_all_columns_and_agrees(spark):
    docs, labels, rows = documents(spark)
    kept = q.keep_good(docs, q.learn_from_documents(docs, labels))
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _, good in rows if good}


def test_without_labels_only_the_base_rule_decides(spark):
    docs, labels, _ = documents(spark)
    out = q.judge_documents(docs, labels.limit(0))
    assert out.where("kept = base_failed").count() == 0
    assert q.judge_documents(docs.limit(0), labels).count() == 0
