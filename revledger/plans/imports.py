"""Reading published XML reports back into a table."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.money import KOPECKS
from ..session import ship_with_tasks, stored
from ..spec import ReportSpec


@F.pandas_udf(T.StringType())
def decode_windows_1251(content: pd.Series) -> pd.Series:
    """Bytes in windows-1251 as text; the one byte that it leaves open becomes a replacement character."""
    return content.map(lambda data: None if data is None else bytes(data).decode("cp1251", errors="replace"))


def read_documents(spark: SparkSession, folder: str, spec: ReportSpec) -> DataFrame:
    """``path, report`` for every file below a folder; ``report`` is null if it is no whole XML report."""
    cells = ", ".join(f"raj{d}: {KOPECKS}" for _, d in spec.district_columns)
    schema = f"bank_date string, data struct<line: array<struct<name: string, {cells}>>>, damage string"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    ship_with_tasks(sys.modules[__name__])
    files = files.select("path", decode_windows_1251("content").alias("text"))
    # The declaration names the encoding of the bytes, which the decoded text no longer has.
    body = F.regexp_replace("text", r"^\s*<\?xml[^>]*\?>\s*", "")
    options = {"rowTag": "bank", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "damage", "ignoreSurroundingSpaces": "false"}
    report = F.from_xml(body, schema, options)
    whole = body.rlike(r"(?s)^<bank>.*</bank>\s*\z")
    read = files.select("path", F.when(whole, report).alias("report"))
    day = F.try_to_date(F.trim("report.bank_date"), "yyyyMMdd")
    good = F.col("report.damage").isNull() & day.isNotNull()
    return read.select("path", F.when(good, F.struct(day.alias("report_date"), "report.data.line")).alias("report"))


def import_reports(spark: SparkSession, folder: str, spec: ReportSpec, output: str) -> DataFrame:
    """The lines of all XML reports below a folder, with exact kopecks, by their position in the document.

    Files that are no XML report, or only part of one, give no rows. Their paths are written
    to ``quarantine`` under ``output``. Spark passes over empty files, so these aren't listed.
    """
    read = stored(read_documents(spark, folder, spec), "documents")
    read.filter("report is null").select("path").write.mode("overwrite").parquet(f"{output}/quarantine")
    lines = read.select("report.report_date", F.posexplode("report.line").alias("at", "line"))
    cells = [F.coalesce(F.col(f"line.raj{d}"), F.lit(0)).cast(KOPECKS).alias(name) for name, d in spec.district_columns]
    return lines.select("report_date", (F.col("at") + 1).alias("position"), F.coalesce("line.name", F.lit("")).alias("label"), *cells)
