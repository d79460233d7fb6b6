"""Kopeck amounts and their display.

Cells are kept in exact kopecks (``decimal(38,6)``, fractions survive the
weighting) and shown as whole currency units rounded half to even, each cell
on its own, so shown parts need not add up to a shown total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KOPECKS = "decimal(38,6)"


def to_major_units(kopecks: Column) -> Column:
    """Kopecks to whole units, ties to even, rounding on the exact decimal.

    Rounding happens at the hundreds of kopecks before the division, so
    250.000001 kopecks shows 3, while 250 shows 2 and 150 shows 2.
    """
    return (F.bround(kopecks.cast(KOPECKS), -2) / F.lit(100)).cast("bigint")


def display_mark(mark: str | None) -> str:
    """The thousands mark actually used: one non-alphanumeric character, else an apostrophe."""
    if mark is None or len(mark) != 1 or mark.isalnum():
        return "'"
    return mark


def group_digits(shown: Column, mark: str | None = " ", grouping: bool = True) -> Column:
    """Decimal digits of a whole amount, grouped by three with ``mark``.

    A minus sign appears only for negative values, never as ``-0``.
    """
    n = shown.cast("bigint")
    if not grouping:
        return n.cast("string")
    return F.translate(F.format_number(n, 0), ",", display_mark(mark))
