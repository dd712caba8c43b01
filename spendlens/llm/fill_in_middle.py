"""Fill-in-the-middle training texts, rearranged column by column with Arrow.

A text is cut twice, which gives a prefix, a middle and a suffix, and is written
with the middle last, each piece behind its mark:

    psm   <P>prefix<S>suffix<M>middle
    spm   <S>suffix<P>prefix<M>middle
    plain the text itself

A whole block of texts is one pipeline of Arrow kernels: its characters become a
list array, the flattened characters learn their text and their place in it, each
piece keeps the characters of its role, and the lists rebuilt from them are joined.

The cuts and the form follow from a digest of the seed and the document's id, so a
document is cut alike in every run and however the table is partitioned.

Defined results: a null text counts as empty.  Empty texts and texts that hold a
mark stay plain, so that ``restored`` can always rebuild the text.  Either cut may
fall on the text's start or end, or both on the same place; the piece is then empty.
Rows that repeat an id are cut by the same digest.  A null id is digested as empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = "<[PSM]>"
#: Bytes of text rearranged at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 21
RESULT = pa.struct([("output", pa.string()), ("form", pa.string()), ("n", pa.int64()),
                    ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])


def characters(texts: pa.Array) -> pa.ListArray:
    """Each text as the list of its characters, which share the texts' own bytes."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2] or pa.py_buffer(b"")
    used = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    starts = np.flatnonzero((used & 0xC0) != 0x80).astype(np.int32)  # all but continuation bytes
    ends = np.append(starts + offsets[0], offsets[-1]).astype(np.int32)
    flat = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), data)
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets - offsets[0]).astype(np.int32), flat)


def _piece(flat: pa.Array, parents: pa.Array, role: pa.Array, n: int) -> pa.Array:
    """The characters of one role, joined text by text."""
    counts = np.bincount(pc.filter(parents, role).to_numpy(), minlength=n)
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(flat, role)), "")


def rearrange(texts: pa.Array, draws: list[np.ndarray], plain_percent: int, spm_percent: int) -> pa.StructArray:
    """One block of texts in their new order, given four draws for each: two cuts, plain or not, and the form."""
    texts = pc.fill_null(texts, "")
    units = characters(texts)
    n = pc.list_value_length(units).to_numpy().astype(np.int64)
    cuts = [draw % (n + 1) for draw in draws[:2]]
    first, second = np.minimum(*cuts), np.maximum(*cuts)

    flat, parents = units.flatten(), pc.list_parent_indices(units)
    begins = units.offsets.slice(0, len(units))
    ordinal = pc.subtract(pa.array(np.arange(len(flat), dtype=np.int32)), pc.take(begins, parents))
    in_prefix = pc.less(ordinal, pc.take(pa.array(first.astype(np.int32)), parents))
    in_suffix = pc.greater_equal(ordinal, pc.take(pa.array(second.astype(np.int32)), parents))
    in_middle = pc.invert(pc.or_(in_prefix, in_suffix))
    prefix, middle, suffix = (_piece(flat, parents, role, len(texts)) for role in (in_prefix, in_middle, in_suffix))

    plain = pc.or_(pc.match_substring_regex(texts, MARK), pa.array((n == 0) | (draws[2] % 100 >= 100 - plain_percent)))
    spm = pa.array(draws[3] % 100 < spm_percent)
    output = pc.if_else(
        plain, texts,
        pc.if_else(spm, pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
                   pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")))
    form = pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm"))
    none = pa.scalar(None, pa.int64())
    return pa.StructArray.from_arrays(
        [output, form, pa.array(n), pc.if_else(plain, none, pa.array(first)), pc.if_else(plain, none, pa.array(second - first))],
        fields=list(RESULT))


def _blocks(texts: pa.Array, block_bytes: int):
    """Ranges of rows that hold about ``block_bytes`` each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + block_bytes, "right")))
        yield start, end
        start = end


def _draws(key: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers from the digest of seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per document: its id, ``output``, ``form``, ``n`` characters, and those of prefix and middle."""

    @F.arrow_udf("output string, form string, n long, prefix_chars long, middle_chars long")
    def rearranged(texts: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        draws = [x.to_numpy() for x in (a, b, c, d)]
        done = [rearrange(texts[i:j], [x[i:j] for x in draws], plain_percent, spm_percent)
                for i, j in _blocks(texts, block_bytes)]
        return pa.concat_arrays(done) if done else pa.array([], RESULT)

    # Else Spark would rearrange again for every field that is used.
    made = rearranged.asNondeterministic()(F.col(text_column), *_draws(F.col(id_column), seed))
    return documents.select(F.col(id_column), made.alias("made")).select(id_column, "made.*")


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged, rebuilt from the result alone."""
    pieces = F.split(output, MARK)
    psm = F.concat(pieces[1], pieces[3], pieces[2])
    spm = F.concat(pieces[2], pieces[3], pieces[1])
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
