import hashlib
import random

import pytest
from pyspark.sql import functions as F

from spendlens.llm import fill_in_middle as fim

# Made-up texts for the test: marks, parts of marks, characters of one to four bytes.
TEXTS = [None, "", "a", "ab", "<P>", "x<M>y", "<", "<<S", "S>M>", "é日\U0001f600á\n", " \n ", "<p>", "P>" * 50]


def plain_version(key, text, plain=10, spm=20, seed=1):
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 100 - plain:
        return key, text, "plain", n, None, None
    p, m, s = text[:a], text[a:b], text[b:]
    if h[3] % 100 < spm:
        return key, f"<S>{s}<P>{p}<M>{m}", "spm", n, a, b - a
    return key, f"<P>{p}<S>{s}<M>{m}", "psm", n, a, b - a


@pytest.mark.parametrize("block_bytes", [1 << 21, 7])
def test_matches_plain_version_and_restores(spark, block_bytes):
    rng = random.Random(1)
    rows = [(k, t, "x") for k, t in enumerate(TEXTS * 3)] + [(None, "no id", "x"), (7, "id 7 again", "x"), (7, "id 7 again", "x")]
    rows += [(k, "".join(rng.choice("<PSM>aé日\U0001f600 ") for _ in range(rng.randrange(40))), "x") for k in range(100, 400)]
    rows += [(999, "long é " * 200_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = fim.fill_in_middle(docs, block_bytes=block_bytes)
    assert sorted(map(tuple, made.collect()), key=str) == sorted((plain_version(k, t) for k, t, _ in rows), key=str)
    texts = made.select(fim.restored(F.col("output"), F.col("form")))
    assert sorted(r[0] for r in texts.collect()) == sorted(t or "" for _, t, _ in rows)


def test_shares_and_empty_table(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    found = {r["form"]: r["count"] for r in fim.fill_in_middle(docs, plain_percent=50, spm_percent=50).groupBy("form").count().collect()}
    assert abs(found["plain"] - 2000) < 200 and abs(found["spm"] - found["psm"]) < 200
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
