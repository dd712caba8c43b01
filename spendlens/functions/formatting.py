"""Display formatting as column expressions.

``format_number`` on a double rounds half to even on the exact binary value,
the same rule Python's ``format`` uses, so labels match what a Python report
would print.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUPEE = "₹"


def fixed(c: Column, decimals: int) -> Column:
    """A double with exactly ``decimals`` decimals and no thousands separators."""
    return F.regexp_replace(F.format_number(c.cast("double"), decimals), ",", "")


def signed_fixed(c: Column, decimals: int) -> Column:
    """Like :func:`fixed` but always with a sign: ``+1.25`` or ``-0.40``."""
    text = fixed(c, decimals)
    return F.when(text.startswith("-"), text).otherwise(F.concat(F.lit("+"), text))


def percent(c: Column, decimals: int = 2) -> Column:
    return F.concat(fixed(c, decimals), F.lit("%"))


def inr_label(c: Column) -> Column:
    """Compact rupee label: crores from 1e7, lakhs from 1e5, thousands from 1e3.

    Smaller values, negatives included, are whole rupees with comma
    thousands separators.
    """
    v = c.cast("double")
    return (
        F.when(v >= 1e7, F.concat(F.lit(RUPEE), fixed(v / 1e7, 2), F.lit("Cr")))
        .when(v >= 1e5, F.concat(F.lit(RUPEE), fixed(v / 1e5, 2), F.lit("L")))
        .when(v >= 1e3, F.concat(F.lit(RUPEE), fixed(v / 1e3, 1), F.lit("K")))
        .when(v.isNotNull(), F.concat(F.lit(RUPEE), F.format_number(v, 0)))
    )
