import math
import random
import re
from collections import Counter

import numpy as np

from spendlens.llm import lexical_search
from spendlens.llm.lexical_search import Ranking, rank_block, search, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute(docs, items, k=10):
    """Every document scored for every item."""
    counted = [(key, Counter(plain_terms(text))) for key, text in docs]
    counted = [(key, c, sum(c.values())) for key, c in counted if c]
    n_docs, length = len(counted), sum(n for _, _, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in set(items):
        scored = []
        for key, c, n in counted:
            m = 25 + 75 * n * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in plain_terms(text) if t in c)
            if score > 0:
                scored.append((-score, key is None, key or 0))
        out += [(item, rank, None if none else key, -score) for rank, (score, none, key) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def test_terms():
    for text in [None, "", "A-b_c1 É日x\x7fÀZ", "ÀÉ AZ@[`{~ \n"]:
        assert [t.decode() for t in terms(text)] == plain_terms(text)


def test_matches_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(60)] + ["É", "日本", "The"]
    odd = [None, "", "...", "w1", "w1 w1", "W1", "the the the", "w2 " * 30_000]
    docs = [(k, t) for k, t in enumerate(odd)] + [(None, "w1 w2 w3"), (3, "w5 w6"), (3, "w5 w6")]
    docs += [(100 + k, " ".join(rng.choices(words, [1 / (i + 1) for i in range(63)], k=rng.randint(1, 60)))) for k in range(900)]
    docs += [(2000 + k, "one of many equal texts w7") for k in range(300)]
    items = [(1, "w1 w2 w2 w50"), (1, "w1 w2 w2 w50"), (2, "equal W7 texts"), (3, None), (4, "unknown"), (5, "É 日本 w1 the"), (2, "w9")]
    items += [(10 + k, " ".join(rng.choices(words, k=20))) for k in range(20)]
    want = brute(docs, items)
    table = spark.createDataFrame([(k, t, "x") for k, t in docs], "doc_id long, text string, rank string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for max_terms in (200_000, 50):
        assert sorted(map(tuple, search(table, asked, max_terms=max_terms).collect()), key=str) == want
    assert search(table.limit(0), asked).count() == 0
    assert search(table, asked.limit(0)).count() == 0


def test_reading_stops_early():
    """Once a document leads on every list, the tails stay unread."""
    n = 100_000
    impacts = np.sort(np.random.default_rng(1).integers(1, 1000, n))[::-1]
    impacts[:10] = np.arange(5010, 5000, -1)
    documents = np.arange(n)
    ranking = Ranking(10)
    assert rank_block([(documents, impacts), (documents, impacts)], n, list(range(n)), ranking) < n / 100
    assert [key for _, _, key in ranking.best] == list(range(10))
    assert lexical_search.weight(10, 10) >= 0
