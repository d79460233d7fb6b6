"""Audits of landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resent_statements(files: DataFrame) -> DataFrame:
    """Groups of files with equal name and byte-identical content, two or more each.

    Files are grouped by name, length and SHA-256 of the content, so only
    digests cross the shuffle, never file bodies.
    """
    f = files.select(
        "file_id", "file_name", "modified", F.length("content").alias("size"), F.sha2("content", 256).alias("digest")
    )
    g = f.groupBy("file_name", "size", "digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("modified", "file_id")).alias("first"),
        F.array_sort(F.collect_list("file_id")).alias("file_ids"),
    )
    return g.filter("copies >= 2").select(
        F.col("first.file_id").alias("first_file_id"), "file_name", "copies", "file_ids"
    )
