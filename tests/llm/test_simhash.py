import random

import numpy as np
import xxhash

from spendlens.llm import simhash
from spendlens.llm.components import connected_components


def plain_fingerprint(text):
    w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        w = w.replace(c, " ")
    w = [x for x in w.split(" ") if x]
    if not w:
        return 0
    h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_groups(values, max_bits):
    """Smallest position reachable over links of at most ``max_bits`` bits, by brute force."""
    name = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= max_bits and name[j] < name[i]:
                    name[i], changed = name[j], True
    return name


def clustered(rng, n):
    """Made-up fingerprints: chains and balls around a few centres, plus scattered ones."""
    centres = [rng.getrandbits(64) for _ in range(4)] + [0, (1 << 64) - 1]
    out = set(centres)
    while len(out) < n:
        v = rng.choice(centres)
        for b in rng.sample(range(64), rng.randint(1, 5)):
            v ^= 1 << b
        out.add(v if rng.random() < 0.9 else rng.getrandbits(64))
    return sorted(out)


def test_fingerprint_matches_its_definition():
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "one TWO", "É É é x", "a b c", "a b c d"]
    texts += [" ".join(rng.choice("ab cd Ef gh ij".split()) for _ in range(n)) for n in (5, 50, 999)]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_links_connect_what_brute_force_connects(spark):
    values = clustered(random.Random(2), 400)
    want = plain_groups(values, 2)
    whole = simhash.link_node_pair(np.array(values, np.uint64), (0, 400), (0, 400), 0, 0, 2)
    assert whole.tolist() == want
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "value long")
    for task_rows in (20_000, 10):  # the second opens crowded nodes again and again
        links = simhash.near_links(df, 2, task_rows)
        found = {r["node"]: r["component"] for r in connected_components(links).collect()}
        groups = {}
        for v, k in zip(signed, want):
            groups.setdefault(k, set()).add(found.get(v, v))
        assert all(len(g) == 1 for g in groups.values())
        assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_documents(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(9999)}" for _ in range(400)]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base), None, "", "a b", "entirely other words here"]
    docs = spark.createDataFrame([(10 - i, t, "x") for i, t in enumerate(texts)] + [(None, "a b", "x")],
                                 "doc_id long, text string, value string")
    rows = simhash.near_duplicates(docs).collect()
    assert {(r["doc_id"], r["component_id"]) for r in rows} == {
        (10, 8), (9, 8), (8, 8), (7, 6), (6, 6), (5, 5), (4, 4), (None, 5)}
    assert {r["doc_id"]: r["fingerprint"] for r in rows}[10] == f"{plain_fingerprint(texts[0]):016x}"
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] or 0 for r in kept.collect()) == [4, 5, 6, 8]  # the text without an id has a copy with one
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    # Made-up rows: repeated whole, one id with two texts, no id at all.
    rows = [(1, "a b c"), (1, "a b c"), (1, "only here of all"), (2, "A B C"), (None, "x y z"), (None, "X y z"), (3, "q"), (3, "q")]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r[0] or 0, r[1].lower()) for r in kept) == [(0, "x y z"), (1, "a b c"), (1, "only here of all"), (3, "q")]
