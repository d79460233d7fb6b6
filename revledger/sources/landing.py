"""Landing folders: listing files and reading what their names and paths say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import char_at, folder_of, name_parses, name_treasury, statement_date


def read_landing(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """List a landing folder (recursively) as ``file_id, path, file_name, modified, length, content``.

    Uses Spark's binary-file source; ``file_id`` is a 64-bit hash of the path.
    Content is read lazily, only when a later operator needs it.
    """
    df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    return df.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        F.col("_metadata.file_name").alias("file_name"),
        F.col("modificationTime").alias("modified"),
        "length",
        "content",
    )


def catalog_columns() -> list:
    """Columns that split ``file_name`` into the statement-name parts and date.

    Names are taken exactly; only the base-36 date digits ignore case. When a
    name does not parse (under 10 characters or no dot in 9th place), every
    part is null.
    """
    n = F.col("file_name")
    ok = name_parses(n)
    b = char_at(n, 3)
    return [
        ok.alias("parses"),
        F.when(ok & b.rlike("^[0-9]$"), b.cast("int")).alias("budget"),
        F.when(ok, char_at(n, 4)).alias("scope"),
        F.when(ok, char_at(n, 5)).alias("kind"),
        F.when(ok, F.substring(n, 6, 2)).alias("date_code"),
        F.when(ok, char_at(n, 8)).alias("seq"),
        F.when(ok, name_treasury(n)).alias("treasury"),
        F.when(ok, statement_date(n, F.col("path"))).alias("report_date"),
    ]


def file_catalog(files: DataFrame) -> DataFrame:
    """Each landing file with the parts of its statement name and the report date."""
    return files.select("file_id", "path", "file_name", *catalog_columns())


def base36_dates(files: DataFrame) -> DataFrame:
    """Report date decoded from the base-36 month and day and the folder year."""
    n = F.col("file_name")
    return files.filter(F.length(n) >= 7).select(
        "file_id", F.substring(n, 6, 2).alias("date_code"), statement_date(n, F.col("path")).alias("report_date")
    )


def malformed_file_names(files: DataFrame) -> DataFrame:
    """Every reason a landing file's name cannot yield a report input."""
    n = F.col("file_name")
    unparsed = ~name_parses(n)
    reasons = F.when(unparsed, F.array(F.lit("unparsed_name"))).otherwise(
        F.array(
            F.when(~char_at(n, 3).isin("0", "1"), F.lit("bad_budget")),
            F.when(~char_at(n, 4).isin("0", "1"), F.lit("bad_scope")),
            F.when(~char_at(n, 5).rlike("^[0-9]$"), F.lit("bad_kind")),
            F.when(statement_date(n, F.col("path")).isNull(), F.lit("invalid_date")),
        )
    )
    out = files.select("file_id", "file_name", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
    return out


def batch_date_conflicts(catalog: DataFrame) -> DataFrame:
    """Folders whose statement files carry two or more report dates, and the files per date."""
    c = catalog.filter(F.col("report_date").isNotNull()).select(
        folder_of(F.col("path")).alias("folder"), "report_date", "path"
    )
    per_date = c.groupBy("folder", "report_date").agg(
        F.count(F.lit(1)).alias("files"), F.first("path").alias("any_path")
    )
    dates = per_date.groupBy("folder").agg(F.count(F.lit(1)).alias("dates"))
    from ..functions.codes import folder_date

    out = per_date.join(dates.filter("dates >= 2"), "folder", "left_semi")
    return out.select("folder", "report_date", folder_date(F.col("folder")).alias("folder_date"), "files")
