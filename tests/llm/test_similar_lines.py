import random

from spendlens.llm.similar_lines import repeated_lines, without_repeated_lines


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[k:] == b[k + 1:] or a[k + 1:] == b[k + 1:])


def brute(docs):
    seen, out = [], {}
    for i, text in sorted(docs, key=lambda d: (d[0] is not None, d[0])):
        out[i] = [len((text or "").split("\n")), []]
        for k, line in enumerate((text or "").split("\n")):
            if line.strip(" \t\n\x0b\x0c\r"):
                if any(one_edit(line, s) for s in seen):
                    out[i][1].append(k)
                seen.append(line)
    return out


def made_up_documents():
    """Lines with planted edits, among them many that differ in one place only."""
    rng = random.Random(6)
    base = ["".join(rng.choice("abc de") for _ in range(rng.randint(1, 30))) for _ in range(25)] + ["aaaaaaaaaaaaaaa", "", " \t"]

    def edited(line):
        for _ in range(rng.choice([0, 1, 1, 2])):
            k = rng.randint(0, len(line))
            line = rng.choice([line[:k] + "é" + line[k:], line[:k] + line[k + 1:], line[:k] + rng.choice("abX") + line[k + 1:]])
        return line

    docs = [(i, "\n".join(edited(rng.choice(base)) for _ in range(rng.randint(1, 6)))) for i in range(120)]
    return docs + [(500, None), (501, ""), (None, "no id but a line\nno id but a line"), (502, "item number 1\nitem number 2\nitem number 3"), (503, "X\nY\nXY\nYZZ")]


def test_matches_brute_force(spark):
    docs = made_up_documents()
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, line string")
    assert {r["doc_id"]: [r["n_lines"], r["dropped"]] for r in repeated_lines(df).collect()} == brute(docs)
    clean = without_repeated_lines(df)
    assert clean.columns == df.columns
    assert {r["doc_id"]: r["text"] for r in clean.collect()}[502] == "item number 1"
    assert repeated_lines(df.limit(0)).count() == 0


def test_rows_that_share_an_id(spark):
    # Made-up rows: one repeated whole, one id with two texts that have different lines at the same place.
    rows = [(1, "first line of all"), (2, "first line of all\nsomething else"), (2, "a text of its own\nfirst line of all"), (3, "stays"), (3, "stays")]
    clean = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, clean.collect())) == [(1, "first line of all"), (2, "a text of its own"), (2, "something else"), (3, "stays"), (3, "stays")]
