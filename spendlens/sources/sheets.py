"""Uploaded payment sheets: CSV reading and header validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUIRED_COLUMNS = ("date", "amount", "vendor", "classes")
# Header names accepted in place of a required column.
COLUMN_SYNONYMS = {"classes": ("mess", "unit")}
# Cell texts read as missing, as spreadsheet exports write them.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "#N/A", "<NA>", "nan", "NaN", "n/a")


class MissingColumnsError(ValueError):
    """Raised when a sheet lacks required columns; ``missing`` names them."""

    def __init__(self, missing):
        self.missing = tuple(missing)
        super().__init__("missing required column(s): " + ", ".join(self.missing))


def resolve_columns(
    df: DataFrame,
    required=REQUIRED_COLUMNS,
    synonyms=COLUMN_SYNONYMS,
) -> DataFrame:
    """Normalise header names and check the required ones are present.

    Headers are trimmed and lower-cased.  A required column may be supplied
    under one of its synonyms (``mess`` or ``unit`` for ``classes``).  Extra
    columns pass through.  Raises :class:`MissingColumnsError`.
    """
    names = [c.strip().lower() for c in df.columns]
    renamed = df.toDF(*names)
    present = set(names)
    for target, alternatives in synonyms.items():
        if target in present:
            continue
        for alt in alternatives:
            if alt in present:
                renamed = renamed.withColumnRenamed(alt, target)
                present.add(target)
                break
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(missing)
    return renamed


def read_sheet_csv(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    upload_id: int | None = None,
) -> DataFrame:
    """Read headed CSV payment sheets with every column as text.

    Quoted fields with doubled quotes are handled.  ``multiline`` allows
    line breaks inside quoted fields but stops Spark from splitting a file
    across tasks, so it is off by default.
    """
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    df = resolve_columns(df)
    for c in REQUIRED_COLUMNS:
        df = df.withColumn(c, F.when(~F.col(c).isin(*NULL_TOKENS), F.col(c)))
    if upload_id is not None:
        df = df.withColumn("upload_id", F.lit(upload_id).cast("bigint"))
    return df
