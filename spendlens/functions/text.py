"""Text cleaning as native column expressions.

Everything here runs inside the JVM (regular expressions, higher-order array
functions), so cleaning stays in whole-stage code generation and never
round-trips rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions; (?U) makes \s, \d and \w follow Unicode rules.
_LEADING_WS = r"(?U)^\s+"
_TRAILING_WS = r"(?U)\s+$"
_WS_RUN = r"(?U)\s+"
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"
_PUNCT = r"[-_/()]"
# Listed one by one, characters are looked up in a table; ranges are compared in turn.
_PLAIN = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NOT_PLAIN = f"[^ 0123456789{_PLAIN}]"
_LETTER_AFTER_DIGIT = f"[0123456789][{_PLAIN}]"

# Unit spellings folded onto the three named units (whole-value replacement,
# applied after trimming and upper-casing).
UNIT_SPELLINGS = {
    "CDH 1": "CDH-1",
    "CDH I": "CDH-1",
    "CDH-01": "CDH-1",
    "CDH 2": "CDH-2",
    "CDH II": "CDH-2",
    "CDH-02": "CDH-2",
    "CAFE-1": "CAFE",
    "CAFE 1": "CAFE",
    "CAFÉ": "CAFE",
}

# Unit codes removed from vendor names before basket mining, in this order,
# and the spelling fixed afterwards.
VENDOR_UNIT_CODES = (r"(?U)cdh[-_\s]*\d*", r"(?U)cafe[-_\s]*\d*")
VENDOR_TYPOS = {"vegitables": "vegetables"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces)."""
    # Two plain patterns are much faster than one with an alternative.
    return F.regexp_replace(F.regexp_replace(_col(c), _LEADING_WS, ""), _TRAILING_WS, "")


def collapse_spaces(c) -> Column:
    """Turn every run of Unicode white space into one space."""
    return F.regexp_replace(_col(c), _WS_RUN, " ")


def title_case(c) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Spark's ``initcap`` only splits on spaces (``o'neil`` stays ``O'neil``);
    splitting on letter runs gives ``O'Neil`` and ``3M`` like the usual
    Python title case.  Most names have letters only after spaces; there
    ``initcap`` does the same and is many times faster.
    """
    text = _col(c)
    runs = F.regexp_extract_all(text, F.lit(_LETTER_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 2**31 - 1))),
        ).otherwise(r),
    )
    return F.when(text.rlike(_NOT_PLAIN) | text.rlike(_LETTER_AFTER_DIGIT), F.array_join(cased, "")).otherwise(F.initcap(text))


def upper_trim(c) -> Column:
    """Trim Unicode white space and upper-case by Unicode rules."""
    return F.upper(strip(c))


def normalize_vendor(c) -> Column:
    """Generic vendor clean-up used by the dashboard ledger.

    Lower-case, each of ``- _ / ( )`` to a space, collapse white space, trim,
    then title-case.  Most names are plain words with one space between them
    by then; those only need their capitals.
    """
    v = F.regexp_replace(_col(c), _PUNCT, " ")
    uneven = v.startswith(" ") | v.endswith(" ") | v.contains("  ")
    plain = ~(uneven | v.rlike(_NOT_PLAIN) | v.rlike(_LETTER_AFTER_DIGIT))
    return F.when(plain, F.initcap(v)).otherwise(title_case(strip(collapse_spaces(F.lower(v)))))


def canonical_vendor(c) -> Column:
    """Vendor name as a basket item, before any alias lookup.

    Lower-case and trim; delete unit codes (``cdh`` or ``cafe`` with optional
    separators and digits, also inside words); punctuation to spaces; fix the
    known typo; collapse white space; trim; title-case.
    """
    v = strip(F.lower(_col(c)))
    for pattern in VENDOR_UNIT_CODES:
        v = F.regexp_replace(v, pattern, "")
    v = F.regexp_replace(v, _PUNCT, " ")
    for wrong, right in VENDOR_TYPOS.items():
        v = F.replace(v, F.lit(wrong), F.lit(right))
    return title_case(strip(collapse_spaces(v)))


def canonical_unit(c) -> Column:
    """Trim, upper-case and fold the known unit spellings onto CDH-1, CDH-2, CAFE."""
    name = upper_trim(c)
    mapping = F.create_map(*[F.lit(x) for kv in UNIT_SPELLINGS.items() for x in kv])
    return F.coalesce(F.element_at(mapping, name), name)


def unit_group(c, main=("CDH-1", "CDH-2"), cafe=("CAFE",)) -> Column:
    """Group exact unit names: main mess, cafe, or UNKNOWN for everything else."""
    col = _col(c)
    return (
        F.when(col.isin(*main), F.lit("MAIN_MESS"))
        .when(col.isin(*cafe), F.lit("CAFE"))
        .otherwise(F.lit("UNKNOWN"))
    )
