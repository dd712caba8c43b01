"""Benford first-digit audits.

Digits are extracted with native string functions and counted with a
partial aggregation, so an audit costs one pass over the data and a shuffle
of at most nine rows per task and group.  The nine-digit table is completed
from a generated grid, so digits that never occur still appear with 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.formatting import percent, signed_fixed
from spendlens.functions.normal import CHI2_8DF_CRITICAL_95, chi2_sf_8df

DIGITS = list(range(1, 10))


def expected_share(digit: Column) -> Column:
    """Benford's expected share of a leading digit: log10(1 + 1/d)."""
    return F.log10(1.0 + 1.0 / digit.cast("double"))


def leading_digit(amount: Column, mode: str = "integer") -> Column:
    """First digit of an amount, or null when it has none.

    ``integer``: first digit of the integer part; amounts below 1 have none.
    ``significant``: first non-zero digit, so 0.05 gives 5.  Positive
    amounts only in both modes.
    """
    if mode == "integer":
        return F.when(amount >= 1, F.substring(F.floor(amount).cast("string"), 1, 1).cast("int"))
    if mode == "significant":
        text = amount.cast("decimal(38,10)").cast("string")
        return F.when(amount > 0, F.regexp_extract(text, "[1-9]", 0).cast("int"))
    raise ValueError(f"unknown mode {mode!r}")


def digit_counts(df: DataFrame, col: str = "amount", mode: str = "integer", by=()) -> DataFrame:
    """Per group and digit 1..9: observed count and the group's n (zeros included).

    Every group present in ``df`` gets nine rows, even one whose values
    have no leading digit at all (n = 0).
    """
    by = list(by)
    bins = [F.struct(F.lit(k).alias("digit"), F.count_if(F.col("digit") == k).alias("observed")) for k in range(1, 10)]
    counted = df.select(*by, leading_digit(F.col(col), mode).alias("digit")).groupBy(*by).agg(
        F.count("digit").alias("n"), F.array(*bins).alias("bins")
    )
    return counted.select(*by, "n", F.explode("bins").alias("bin")).select(*by, "bin.digit", "bin.observed", "n")


def benford_table(df: DataFrame, col: str = "amount", mode: str = "integer", expected: str = "rounded", by=()) -> DataFrame:
    """Observed and Benford-expected counts and percentages for digits 1..9.

    ``expected='rounded'`` uses max(1, round-half-even(p·n)) as the expected
    count; ``'exact'`` uses p·n unrounded.
    """
    t = digit_counts(df, col, mode, by)
    p = expected_share(F.col("digit"))
    if expected == "rounded":
        exp_count = F.greatest(F.lit(1), F.bround(p * F.col("n"), 0)).cast("bigint")
    else:
        exp_count = p * F.col("n")
    obs_pct = F.when(F.col("n") > 0, F.col("observed") / F.col("n") * 100.0)
    return t.select(
        *by,
        F.col("digit").cast("int").alias("digit"),
        "observed",
        obs_pct.alias("observed_pct"),
        exp_count.alias("expected_count"),
        (p * 100.0).alias("expected_pct"),
        (obs_pct - p * 100.0).alias("deviation_pts"),
        "n",
    )


def benford_test(
    table: DataFrame,
    by=(),
    strict: bool = False,
    critical: float = CHI2_8DF_CRITICAL_95,
) -> DataFrame:
    """Chi-square statistic over the nine digits, its 8-df p-value and a verdict.

    Conforms when chi2 <= critical, or chi2 < critical with ``strict``.
    """
    by = list(by)
    term = (F.col("observed") - F.col("expected_count")) ** 2 / F.col("expected_count")
    agg = table.groupBy(*by).agg(
        F.first("n").alias("n"),
        F.sum(F.when(F.col("n") > 0, term)).alias("chi2"),
    )
    chi2 = F.when(F.col("n") > 0, F.col("chi2"))
    verdict = chi2 < critical if strict else chi2 <= critical
    return agg.select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        chi2.alias("chi2"),
        chi2_sf_8df(chi2).alias("p_value"),
        F.lit(critical).alias("critical"),
        verdict.alias("conforms"),
    )


def benford_report(table: DataFrame) -> DataFrame:
    """Percentages with two decimals and '%', deviation with an explicit sign."""
    return table.select(
        "digit",
        percent(F.col("observed_pct"), 2).alias("observed_pct"),
        percent(F.col("expected_pct"), 2).alias("expected_pct"),
        F.concat(signed_fixed(F.col("deviation_pts"), 2), F.lit("%")).alias("deviation"),
    ).orderBy("digit")


__all__ = ["leading_digit", "digit_counts", "benford_table", "benford_test", "benford_report"]
