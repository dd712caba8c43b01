import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendlens.llm import byte_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    """Made-up texts of letters, marks and white space from many scripts."""
    rng = random.Random(4)
    parts = [chr(c) for c in [*range(256), 0x1680, 0x2003, 0x2028, 0x3000, 0x301, 0x660, 0x4E00, 0x1F600]]
    parts += ["<|endoftext|>", "'ll", "  ", " the", "tion"]
    return ["", " ", "a" * 3000, "word " * 2000] + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(2000)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_ids_equal_the_library_s(library):
    with open(PATH, encoding="utf-8") as f:
        bpe = byte_bpe.ByteBpe(f.read())
    for text in odd_texts():
        ids = np.frombuffer(bpe.encode(text), np.int32).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert bpe.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_round_trip_of_documents(spark, library):
    texts = [None, *odd_texts()[:200]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = {r["doc_id"]: r for r in byte_bpe.round_trip(docs, PATH).collect()}
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert tuple(rows[i])[1:] == (
            len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256((t or "").encode()).hexdigest())
    assert byte_bpe.round_trip(docs.limit(0), PATH).count() == 0
