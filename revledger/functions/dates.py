"""Date labels and output names of a report date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bank_label(d: Column) -> Column:
    """``DD.MM.YYYY``."""
    return F.date_format(d, "dd.MM.yyyy")


def compact(d: Column) -> Column:
    """``YYYYMMDD``."""
    return F.date_format(d, "yyyyMMdd")


def document_name(d: Column, extension: str) -> Column:
    """``YYYY/bankMMDD.<extension>``: the year folder keeps years apart."""
    return F.concat(F.date_format(d, "yyyy"), F.lit("/bank"), F.date_format(d, "MMdd"), F.lit("." + extension))


def snapshot_name(d: Column) -> Column:
    """``bankYYYYMMDD``."""
    return F.concat(F.lit("bank"), compact(d))
