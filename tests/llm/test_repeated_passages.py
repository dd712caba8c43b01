import random
import re

import numpy as np

from spendlens.llm import repeated_passages as rp

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows, k):
    """Every window of every document looked up in all others."""
    first = {}
    for key, text in rows:
        found = WORD.findall(text or "")
        for i in range(len(found) - k + 1 if key is not None else 0):
            window = tuple(found[i:i + k])
            first[window] = min(first.get(window, key), key)
    out = []
    for key, text in rows:
        found = WORD.findall(text or "")
        gone = set()
        for i in range(len(found) - k + 1 if key is not None else 0):
            if first[tuple(found[i:i + k])] < key:
                gone.update(range(i, i + k))
        out.append((key, len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone)))
    return sorted(out, key=str)


def made_up_documents(rng):
    """Random texts that share passages, with edits, overlaps and repeats inside a text."""
    vocabulary = [f"w{i}" for i in range(40)] + ["é", "日本", "W1"]
    passages = [rng.choices(vocabulary, k=rng.randint(5, 60)) for _ in range(12)]
    rows = []
    for key in range(150):
        found = []
        for _ in range(rng.randint(0, 5)):
            part = list(rng.choice(passages))[rng.randint(0, 4):]
            if part and rng.random() < 0.3:
                part[rng.randrange(len(part))] = "edited"
            found += part + rng.choices(vocabulary, k=rng.randint(0, 20))
        rows.append((key, "".join(w + rng.choice([" ", "\n", "\t \x0b"]) for w in found)))
    common = " ".join(f"c{i}" for i in range(30))
    rows += [(1000 + i, f"x{i} {common} y{i}") for i in range(300)]
    rows += [(5, "same id, " + common), (5, "same id, other text " + common + " " + " ".join(passages[0])), (5, "same id, " + common)]
    rows += [(None, common), (-1, None), (-2, ""), (-3, "few words"), (-4, "again " * 500), (2000, "again " * 700), (2001, common)]
    return rows


def test_matches_brute_force(spark):
    rows = made_up_documents(random.Random(5))
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, found string").repartition(5)
    for k, group, bits in ((13, 6, 26), (13, 6, 6), (4, 2, 26), (5, 5, 26)):
        got = rp.without_repeated_passages(docs, k, group, bits).collect()
        assert sorted(map(tuple, got), key=str) == brute(rows, k), (k, group, bits)
    assert rp.without_repeated_passages(docs.limit(0)).count() == 0


def test_neighbours():
    values = np.random.default_rng(1).integers(0, 1 << 63, 100).astype(np.uint64)
    twice = np.concatenate([values, values])
    for k in (1, 2, 6, 13, 99):
        found = rp.neighbours(twice, k)
        assert len(found) == 201 - k and (found[:101 - k] == found[100:]).all() and len(set(found.tolist())) == 100
        assert rp.least_of(values, k).tolist() == [min(values[i:i + k]) for i in range(101 - k)]
