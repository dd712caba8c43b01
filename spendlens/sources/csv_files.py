"""Uploaded CSV files, held as whole texts with a header of their own each.

Spark's CSV reader expects one header for all files, so every text is read by
Python's ``csv`` module inside the tasks, one file at a time.
"""

from __future__ import annotations

import csv
import re
from io import StringIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.sources.sheets import COLUMN_SYNONYMS

#: Required columns, and those a file may lack.
REQUIRED, OPTIONAL = ("amount", "date"), ("vendor", "classes")
FIELDS = ("date", "amount", "vendor", "classes")
SHEET = pa.struct([
    ("status", pa.string()), ("missing_columns", pa.list_(pa.string())),
    ("lines", pa.list_(pa.struct([(f, pa.string()) for f in FIELDS]))),
])
SHEET_TYPE = "status string, missing_columns array<string>, lines array<struct<{}>>".format(
    ", ".join(f"{f}: string" for f in FIELDS))
END = "end"


def parse_csv(content: str | None) -> dict:
    """One file's lines as dicts, or why it is refused: no_data, parse_error or missing_columns."""
    def refused(status, missing=()):
        return {"status": status, "missing_columns": list(missing), "lines": []}

    csv.field_size_limit(1 << 31)
    text = (content or "").removeprefix("\ufeff")
    # ``csv`` refuses a carriage return that ends no line, so a character that the text lacks stands for it.
    lone_return = next(chr(c) for c in range(0xE000, 0x110000) if chr(c) not in text)
    text = re.sub(r"\r(?!\n)", lone_return, text)
    # An open quote swallows the end mark.
    records = [r for r in csv.reader(StringIO(f"{text}\n{END}", newline="\n")) if r]
    closed = records.pop() == [END]
    if closed and not records:
        return refused("no_data")
    if not closed or any(len(r) > len(records[0]) for r in records):
        return refused("parse_error")
    places = {}
    for k, name in enumerate(records[0]):
        places.setdefault(name.replace(lone_return, "\r").strip().lower(), k)
    if missing := [c for c in REQUIRED if c not in places]:
        return refused("missing_columns", missing)
    for name, others in COLUMN_SYNONYMS.items():
        for other in others:
            if name not in places and other in places:
                places[name] = places[other]
    found = [(f, places[f]) for f in FIELDS if f in places]
    lines = [{f: r[k].replace(lone_return, "\r") or None for f, k in found if k < len(r)} for r in records[1:]]
    return {"status": "ok", "missing_columns": [], "lines": lines}


def parsed_sheet(content: Column) -> Column:
    """The file's text as a struct of status, missing_columns and lines."""

    @F.arrow_udf(SHEET_TYPE)
    def parse(contents: pa.Array) -> pa.Array:
        return pa.array([parse_csv(c.as_py()) for c in contents], SHEET)

    # Else Spark would parse again for every field taken from the struct.
    return parse.asNondeterministic()(content)


def parse_files(files: DataFrame) -> DataFrame:
    """file_id, uploaded_at, status, missing_columns and lines of every file."""
    return files.select("file_id", "uploaded_at", parsed_sheet(F.col("content")).alias("sheet")).select(
        "file_id", "uploaded_at", "sheet.*")


def sheet_lines(parsed: DataFrame) -> DataFrame:
    """One row per line of the accepted files, with every field as typed."""
    return parsed.select("file_id", "uploaded_at", F.explode("lines").alias("line")).select("file_id", "uploaded_at", "line.*")


def file_report(parsed: DataFrame, ledger: DataFrame) -> DataFrame:
    """What became of each file; ``ledger`` holds the lines that were taken in."""
    taken = ledger.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("taken"), F.countDistinct("vendor_clean").alias("v"), F.countDistinct("unit").alias("u"))

    def if_ok(value: Column) -> Column:
        return F.when(F.col("status") == "ok", value)

    records = F.coalesce("taken", F.lit(0))
    files = parsed.select("file_id", "status", "missing_columns", F.size("lines").cast("long").alias("n"))
    return files.join(taken, "file_id", "left").select(
        "file_id", "status", "missing_columns", if_ok(records).alias("records"), if_ok(F.col("n") - records).alias("rejected"),
        if_ok(F.coalesce("v", F.lit(0))).alias("vendors"), if_ok(F.coalesce("u", F.lit(0))).alias("units"),
    )
