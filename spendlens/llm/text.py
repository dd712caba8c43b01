"""Column expressions on raw text that several corpus operators share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def replace_each(text: Column, characters: str, to: str) -> Column:
    """Replace each of ``characters``; plain replacement costs a third of a regular expression."""
    return reduce(lambda c, ch: F.replace(c, F.lit(ch), F.lit(to)), characters, text)


def without_white_space(text: Column) -> Column:
    return replace_each(text, WHITE_SPACE, "")


def words(text: Column) -> Column:
    """The maximal runs of characters that are not ASCII white space, in order."""
    return F.array_remove(F.split(replace_each(text, WHITE_SPACE[1:], " "), " "), "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body mentions it."""
    return F.transform(F.array(value), body)[0]
