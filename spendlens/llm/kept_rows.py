"""Keep or drop rows of a table by verdicts found elsewhere.

Ids alone don't tell rows apart: a table may repeat a row, or give one id to two
texts.  Verdicts are therefore given on an id together with a hash of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version(text: Column) -> Column:
    """Tells texts of one id apart."""
    return F.xxhash64(text)


def one_of_each(rows: DataFrame, verdicts: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The rows that stay, with all their columns.

    ``verdicts`` has id, version, ``copies``, the number of such rows, and ``kept``.  Rows
    without a verdict stay; of rows that a kept verdict stands for, one does.
    """
    named = rows.select(F.struct("*").alias("row"), F.col(id_column).alias("own_id"), version(F.col(text_column)).alias("own_version"))

    def same(other: DataFrame) -> Column:
        return named["own_id"].eqNullSafe(other["id"]) & (named["own_version"] == other["version"])

    judged = verdicts.where("NOT kept OR copies > 1")
    twins = verdicts.where("kept AND copies > 1")
    single = named.join(judged, same(judged), "left_anti")
    first = named.join(twins, same(twins), "left_semi").dropDuplicates(["own_id", "own_version"])
    return single.unionByName(first).select("row.*")
