"""Which statement files enter a report.

A file is selected when its kind is '0' and its scope fits its treasury: for a
consolidated treasury the state-budget file of either scope or the local-budget
file of the consolidated scope ('0'); for any other treasury, listed or not,
the territorial scope ('1'). A selected file is taken for ingest when its
date is valid and its treasury is configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import char_at, folder_of
from ..sources.landing import catalog_columns


def _flags(treasuries: DataFrame) -> DataFrame:
    return treasuries.select(
        "treasury",
        F.col("district").cast("int").alias("district"),
        F.coalesce(F.col("consolidated"), F.lit(False)).alias("consolidated"),
        F.lit(True).alias("configured"),
    )


def with_selection(files: DataFrame, treasuries: DataFrame) -> DataFrame:
    """Files whose names parse, with catalog fields, treasury flags and ``selected``."""
    cat = files.select("*", *catalog_columns()).filter("parses")
    n = F.col("file_name")
    g, z, t = char_at(n, 3), char_at(n, 4), char_at(n, 5)
    c = cat.join(_flags(treasuries), "treasury", "left")
    cons = F.coalesce(F.col("consolidated"), F.lit(False))
    selected = (t == "0") & F.when(cons, (g == "0") | ((g == "1") & (z == "0"))).otherwise(z == "1")
    return c.withColumn("selected", selected).withColumn("configured", F.coalesce("configured", F.lit(False)))


def statement_selection(files: DataFrame, treasuries: DataFrame) -> DataFrame:
    """Every parsable statement name with its treasury and whether it is selected."""
    meta = files.select("file_id", "path", "file_name")
    return with_selection(meta, treasuries).select("file_id", "file_name", "treasury", "selected")


def unknown_treasuries(files: DataFrame, treasuries: DataFrame) -> DataFrame:
    """Selected files whose treasury is not configured (exact text, so '17' is not '017')."""
    meta = files.select("file_id", "path", "file_name")
    s = with_selection(meta, treasuries)
    return s.filter(F.col("selected") & ~F.col("configured")).select("file_id", "file_name", "treasury")


def taken_files(files: DataFrame, treasuries: DataFrame) -> DataFrame:
    """Selected files with a valid date and a configured treasury, content included."""
    s = with_selection(files, treasuries)
    return s.filter(F.col("selected") & F.col("configured") & F.col("report_date").isNotNull())


def batch_report_date(files: DataFrame, treasuries: DataFrame) -> DataFrame:
    """Per folder, the smallest selected, validly dated file name (ties by file_id) and its date."""
    meta = files.select("file_id", "path", "file_name")
    s = with_selection(meta, treasuries).filter(F.col("selected") & F.col("report_date").isNotNull())
    g = s.groupBy(folder_of(F.col("path")).alias("folder")).agg(
        F.min(F.struct("file_name", "file_id", "report_date")).alias("first")
    )
    return g.select("folder", "first.file_name", "first.report_date")
