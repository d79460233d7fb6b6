"""Statement names and landing paths.

A statement is named ``FTGZTMDN.XXX``: G budget (0 state, 1 local), Z scope
(0 consolidated, 1 territorial), T kind (0 for statements), M and D the month
and day as one base-36 digit each, N a sequence letter and XXX the treasury
office. The year is not in the name; it comes from the ``year=YYYY`` folder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def char_at(s: Column, pos: int) -> Column:
    """The character at 1-based position ``pos``."""
    return F.substring(s, pos, 1)


def name_parses(name: Column) -> Column:
    """At least 10 characters with a dot in 9th place."""
    return (F.length(name) >= 10) & (char_at(name, 9) == ".")


def name_treasury(name: Column) -> Column:
    """Everything after the dot in 9th place."""
    return name.substr(F.lit(10), F.length(name))


def base36_digit(c: Column) -> Column:
    """Value of one base-36 digit (0-9, then A-Z or a-z), null otherwise."""
    return F.when(c.rlike("^[0-9A-Za-z]$"), F.conv(c, 36, 10).cast("int"))


def path_year(path: Column) -> Column:
    """The four digits after ``year=`` in a path, as an int."""
    return F.nullif(F.regexp_extract(path, r"year=([0-9]{4})", 1), F.lit("")).cast("int")


def folder_date(path: Column) -> Column:
    """The date named by the ``year=YYYY`` and ``day=MMDD`` folders of a path."""
    y = F.regexp_extract(path, r"year=([0-9]{4})", 1)
    md = F.regexp_extract(path, r"day=([0-9]{4})", 1)
    return F.when((y != "") & (md != ""), F.try_to_date(F.concat(y, md), "yyyyMMdd"))


def safe_date(year: Column, month: Column, day: Column) -> Column:
    """A date, or null when the parts do not name a real day (30 February)."""
    text = F.concat_ws("-", year.cast("string"), month.cast("string"), day.cast("string"))
    return F.when(
        year.isNotNull() & month.isNotNull() & day.isNotNull(),
        F.try_to_date(text, "yyyy-M-d"),
    )


def statement_date(name: Column, path: Column) -> Column:
    """Report date from the base-36 month (6th) and day (7th) and the folder year."""
    return safe_date(path_year(path), base36_digit(char_at(name, 6)), base36_digit(char_at(name, 7)))


def folder_of(path: Column) -> Column:
    """A path up to and including its last '/'."""
    return F.regexp_extract(path, r"^(.*/)", 1)
