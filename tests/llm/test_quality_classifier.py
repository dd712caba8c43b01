import math
import os
import random
import zlib
from collections import defaultdict

import pytest

from spendlens.llm import quality_classifier as q


def test_held_out_accuracy(spark):
    """Trained on four folds of the labelled documents, the model separates the fifth."""
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("documents", "labels"))
    rows = {r["doc_id"]: r for r in q.classify(docs, labels).collect()}
    assert len(rows) == docs.count()
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in rows.items())
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows.values())
    new = [(rows[r["doc_id"]]["score"], r["quality"]) for r in labels.collect() if rows[r["doc_id"]]["held_out"]]
    good, bad = [s for s, y in new if y], [s for s, y in new if not y]
    assert bad and sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad)) > 0.9


def test_odd_rows(spark):
    # Made-up documents and labels.
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (None, "x y", 0.5), (4, "one two " * 9999, 0.5), (4, "a", 0.5)],
                                 "doc_id long, text string, score double")
    none = spark.createDataFrame([(None, 1), (2, None)], "doc_id long, quality int")
    assert [r["score"] for r in q.classify(docs, none).collect()] == [0.5] * 5
    some = spark.createDataFrame([(1, 1), (2, 0), (4, 1), (4, 0)], "doc_id long, quality int")
    rows = q.classify(docs, some).collect()
    assert len(rows) == 5 and rows[0]["score"] == rows[1]["score"]
    assert q.classify(docs.limit(0), some).count() == 0


def test_updates_match_a_plain_version():
    """Weights learned slot by slot, as the published update rule states it."""
    rng, model = random.Random(3), q.Ftrl(alpha=0.3, beta=0.7, l1=0.05, l2=0.01)
    z, n = defaultdict(float), defaultdict(float)

    def weight(i):
        if abs(z[i]) <= 0.05:
            return 0.0
        return -(z[i] - math.copysign(0.05, z[i])) / ((0.7 + math.sqrt(n[i])) / 0.3 + 0.01)

    texts = [" ".join(rng.choices("abcdefgh", k=rng.randint(0, 12))) for _ in range(80)]
    for text in texts:
        label = int("a" in text)
        slots, values = q.features(text)
        x = dict(zip(slots.tolist(), values.tolist()))
        w = {i: weight(i) for i in x}
        miss = 1 / (1 + math.exp(-sum(w[i] * v for i, v in x.items()))) - label
        for i, v in x.items():
            g = miss * v
            z[i] += g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / 0.3 * w[i]
            n[i] += g * g
        model.learn(slots, values, label)
    used = sorted(z)
    assert model.weights(used).tolist() == pytest.approx([weight(i) for i in used])
    assert any(weight(i) for i in used) and not all(weight(i) for i in used)
