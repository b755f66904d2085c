"""Text clean-up expressions.

Code, flag and name columns come from fixed-width source fields, so trailing blanks carry
no meaning; case and inner spaces do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code(col: str | Column) -> Column:
    """A code, flag or name with its trailing blanks removed."""
    return F.rtrim(F.col(col) if isinstance(col, str) else col)


def strip_whitespace(col: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included; inner text is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def without_commas(col: str | Column) -> Column:
    """An order number written with thousands commas, as plain digits."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit(","), F.lit(""))


def cut(col: str | Column, start: int, length: int) -> Column:
    """Up to ``length`` characters from 1-based position ``start``; empty when the text is shorter."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, start, length)


def dotted_day(col: str | Column) -> Column:
    """Four-digit year, two-digit month and unpadded day joined by dots, such as 2024.05.7."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy.MM.d")


def branch_label(col: str | Column, names: dict[int, str]) -> Column:
    """Display name of a branch code; codes without a name show as their number."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for branch_id, name in sorted(names.items()):
        expr = (F.when(c == branch_id, name) if expr is None else expr.when(c == branch_id, name))
    fallback = c.cast("string")
    return fallback if expr is None else expr.otherwise(fallback)
