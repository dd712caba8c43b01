"""Star-schema warehouse: joins, monthly reports, name maps, integrity, loads.

The warehouse is ``fact_expense`` (one row per payment) with the dimensions
``dim_date``, ``dim_vendor`` and ``dim_mess_unit``.  Joins are plain equi-joins
on surrogate keys.  The vendor and unit dimensions grow with the data, so the
choice between a broadcast and a shuffle join is left to adaptive execution,
which decides on measured sizes at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.text import canonical_unit, canonical_vendor, unit_group, upper_trim

NAMED_UNITS = ("CDH-1", "CDH-2", "CAFE")


def star_join(
    fact: DataFrame,
    dates: DataFrame | None = None,
    vendors: DataFrame | None = None,
    units: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join the fact table to the dimensions given (and only those).

    With ``how='inner'`` a fact whose key is null or unknown drops out for
    every dimension joined; dimensions left out do not filter anything.
    """
    out = fact
    if dates is not None:
        out = out.join(dates, "date_id", how)
    if vendors is not None:
        out = out.join(vendors, "vendor_id", how)
    if units is not None:
        out = out.join(units, "mess_unit_id", how)
    return out


def star_join_ledger(fact, dates, vendors, units) -> DataFrame:
    """The payment ledger rebuilt from all three dimensions, values as stored."""
    return star_join(fact, dates, vendors, units).select(
        "expense_id", "full_date", "vendor_name", "mess_unit_name", "amount"
    )


def extract_ledger(joined: DataFrame) -> DataFrame:
    """Clean a star-joined ledger: complete, positive, standardised names, by date."""
    return (
        joined.dropna(subset=["full_date", "vendor_name", "mess_unit_name", "amount"])
        .where(F.col("amount") > 0)
        .select(
            "expense_id",
            "full_date",
            upper_trim(F.col("vendor_name")).alias("vendor_name"),
            canonical_unit(F.col("mess_unit_name")).alias("mess_unit_name"),
            "amount",
        )
        .orderBy("full_date")
    )


def daily_expense(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Spend per date joining only the calendar dimension; nulls ignored."""
    return (
        star_join(fact.select("date_id", "amount"), dates.select("date_id", "full_date"))
        .groupBy("full_date")
        .agg(F.sum("amount").alias("total_expense"))
        .orderBy("full_date")
    )


def named_unit_rows(ledger: DataFrame, units=NAMED_UNITS) -> DataFrame:
    """Rows of the named units, by exact stored name, with their unit group."""
    return ledger.where(F.col("mess_unit_name").isin(*units)).withColumn("unit_group", unit_group(F.col("mess_unit_name")))


def monthly_wastage_report(rows: DataFrame, baseline: float = 100.0) -> DataFrame:
    """Per date: total, month's mean daily total, high-wastage flag and index.

    The month window runs over the daily table, so it holds at most one
    month of days.
    """
    daily = rows.where(F.col("full_date").isNotNull()).groupBy("full_date").agg(
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).alias("total_expense")
    )
    w = Window.partitionBy(F.trunc("full_date", "month"))
    out = daily.select(
        "full_date",
        F.trunc("full_date", "month").alias("month"),
        "total_expense",
        (F.sum("total_expense").over(w).cast("double") / F.count(F.lit(1)).over(w)).alias("month_avg"),
        (F.col("total_expense") * F.count(F.lit(1)).over(w) > F.sum("total_expense").over(w)).alias("high_wastage"),
    )
    return out.withColumn(
        "estimated_wastage_kg",
        F.when(F.col("month_avg") != 0, F.col("total_expense").cast("double") / F.col("month_avg") * baseline),
    ).orderBy("full_date")


def group_mean_payment(rows: DataFrame) -> DataFrame:
    """Mean amount per payment row for each (month, unit group)."""
    return (
        rows.where(F.col("full_date").isNotNull()).groupBy(F.trunc("full_date", "month").alias("month"), "unit_group")
        .agg(F.try_divide(F.sum("amount").cast("double"), F.count("amount")).alias("mean_payment"))
        .orderBy("month", "unit_group")
    )


def group_wastage(means: DataFrame, report: DataFrame, baseline: float = 100.0) -> DataFrame:
    """Group mean payment against the month's mean daily total × 100."""
    month_avg = report.groupBy("month").agg(F.first("month_avg").alias("month_avg"))
    out = means.join(month_avg, "month", "left")
    return out.select(
        "month", "unit_group", "mean_payment", "month_avg",
        F.when(F.col("month_avg") != 0, F.col("mean_payment") / F.col("month_avg") * baseline).alias(
            "estimated_wastage_kg"
        ),
    ).orderBy("month", "unit_group")


def unit_group_mapping(ledger: DataFrame) -> DataFrame:
    """Distinct (unit, group) pairs of the named units as stored."""
    return (
        named_unit_rows(ledger)
        .select(F.col("mess_unit_name").alias("unit"), "unit_group")
        .distinct()
        .orderBy("unit")
    )


def unit_name_map(units: DataFrame) -> DataFrame:
    return units.where(F.col("mess_unit_name").isNotNull()).select(
        "mess_unit_id", "mess_unit_name", canonical_unit(F.col("mess_unit_name")).alias("unit")
    )


def vendor_canonical_map(vendors: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each vendor name as a basket item: unit codes stripped, typo fixed, aliases applied.

    The alias table grows with the vendor list, so it is an ordinary left
    join (adaptive execution broadcasts it when it is small).
    """
    cleaned = vendors.where(F.col("vendor_name").isNotNull()).select(
        "vendor_id", "vendor_name", canonical_vendor(F.col("vendor_name")).alias("__c")
    )
    a = aliases.select(F.col("alias").alias("__c"), F.col("canonical_name"))
    return cleaned.join(a, "__c", "left").select(
        "vendor_id", "vendor_name", F.coalesce(F.col("canonical_name"), F.col("__c")).alias("canonical")
    )


def spend_cube(ledger: DataFrame) -> DataFrame:
    """Payments and spend for every combination of month, unit and vendor, and for all their subtotals.

    The ledger is read once: payments are summed to the finest level first, and the
    subtotals come from there.  ``level`` names the columns a row is grouped by, which
    tells a subtotal's empty column from a name or date that is missing.
    """
    keys = ("month", "mess_unit_name", "vendor_name")
    finest = ledger.groupBy(F.trunc("full_date", "month").alias("month"), *keys[1:]).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("spend"))
    chosen = [F.when(F.grouping(key) == 0, F.lit(name)) for key, name in zip(keys, ("month", "unit", "vendor"))]
    level = F.concat_ws(",", *chosen)
    return finest.cube(*keys).agg(
        level.alias("level"), F.sum("n").alias("payments"), F.sum("spend").cast("decimal(28,2)").alias("total")
    ).select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *keys, "payments", "total")


def replaced_ids(names: DataFrame, id_col: str, name: Column) -> DataFrame:
    """(id, kept_id) of every dimension row whose ``name`` a row with a lower id has too."""
    named = names.select(F.col(id_col).alias("id"), name.alias("name")).where("name != ''")
    kept = named.groupBy("name").agg(F.min("id").alias("kept_id"))
    return named.join(kept, "name").where("id != kept_id").select("id", "kept_id")


def repoint(fact: DataFrame, replaced: DataFrame, column: str) -> DataFrame:
    """The facts with every replaced id of ``column`` exchanged for the kept one."""
    ids = replaced.select(F.col("id").alias(column), "kept_id")
    return fact.join(ids, column, "left").withColumn(column, F.coalesce("kept_id", column)).drop("kept_id")


def _violations(df: DataFrame, table: str, column: str, kind: str, value: Column) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            value.alias("value"),
            F.lit(kind).alias("kind"),
            "rows",
        )
    )


def check_integrity(fact, dates, vendors, units) -> DataFrame:
    """One row per primary-key, unique-name or foreign-key violation."""
    tables = {"dim_date": dates, "dim_vendor": vendors, "dim_mess_unit": units, "fact_expense": fact}
    keys = {"dim_date": "date_id", "dim_vendor": "vendor_id", "dim_mess_unit": "mess_unit_id", "fact_expense": "expense_id"}
    uniques = {"dim_date": "full_date", "dim_vendor": "vendor_name", "dim_mess_unit": "mess_unit_name"}
    parts = []
    for t, k in keys.items():
        parts.append(_violations(tables[t], t, k, "duplicate_key", F.col(k).cast("string")))
    for t, u in uniques.items():
        text = F.date_format(F.col(u), "yyyy-MM-dd") if u == "full_date" else F.col(u)
        parts.append(_violations(tables[t], t, u, "duplicate_unique", text))
    for dim, k in (("dim_date", "date_id"), ("dim_vendor", "vendor_id"), ("dim_mess_unit", "mess_unit_id")):
        held = fact.where(F.col(k).isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias("rows"))
        missing = held.join(tables[dim].select(k), k, "left_anti")
        parts.append(
            missing.select(
                F.lit("fact_expense").alias("table_name"),
                F.lit(k).alias("column_name"),
                F.col(k).cast("string").alias("value"),
                F.lit("missing_reference").alias("kind"),
                "rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "column_name", "kind", "value")
