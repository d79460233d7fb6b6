"""Publishing: snapshots, report files, the report from raw statements, incremental refresh.

Every store is partitioned by ``report_date`` and written with dynamic
partition overwrite, so a rerun replaces exactly the dates it recomputes and
a retried job rewrites the same partitions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.contributions import contribution_totals
from ..operators.postings import with_district
from ..operators.selection import with_selection
from ..session import stored
from . import export, ingest
from . import report as rp
from ..spec import ReportSpec

LEDGER_COLUMNS = ["report_date", "treasury", "budget", "section", "chapter", "paragraph", "item", "amount"]
REPORT_COLUMNS_BASE = ["report_date", "block", "position", "row_kind", "row_id", "label"]


def ledger_snapshot(postings: DataFrame, spec: ReportSpec, root: str, dates: list | None = None) -> DataFrame:
    """Store postings (with district) and line totals by report date; return the line-total store.

    With ``dates`` only those report dates are recomputed and replaced; all
    other stored dates stay as they were.
    """
    spark = postings.sparkSession
    if dates is not None:
        days = spark.createDataFrame([(str(d),) for d in dates], "day string")
        days = days.select(F.to_date("day").alias("report_date")).distinct()
        postings = postings.join(days, "report_date", "left_semi")
    else:
        days = postings.select("report_date").distinct()
    ingest.write_by_date(with_district(postings, spec.treasuries), f"{root}/postings", days)
    totals = rp.allocate(postings, spec).totals
    ingest.write_by_date(totals, f"{root}/line_totals", days)
    return ingest.read_by_date(spark, f"{root}/line_totals", ["report_date", "line_code", "district", "amount"]).select(
        "report_date", "line_code", F.col("district").cast("int"), F.col("amount").cast("decimal(38,6)")
    )


def report_from_files(
    spark: SparkSession,
    files: DataFrame,
    archives: DataFrame | None,
    spec: ReportSpec,
    root: str,
    as_of=None,
) -> DataFrame:
    """The daily report straight from statement files, published per date.

    Steps: select statements by name (an error when none is selected);
    quarantine unknown treasuries, invalid dates and unreadable records; write
    decoded postings by report date; build the report for every date having a
    selected, validly dated file; write one XML and one HTML document per date,
    the HTML with the day's contribution total from the archives.

    A later batch into the same ``root`` leaves the other dates' postings and documents
    as they are. It replaces the dates of its own files, so it must bring all of a date's
    files.
    """
    meta = files.select("file_id", "path", "file_name")
    selected = with_selection(meta, spec.treasuries).filter("selected")
    if selected.isEmpty():
        raise ValueError("no statement file is selected: nothing to report")
    dates = selected.filter(F.col("report_date").isNotNull()).select("report_date").distinct()
    ingest.store_statements(files, spec.treasuries, root, dates)
    postings = ingest.read_by_date(spark, f"{root}/postings", ingest.POSTING_COLUMNS).select(*LEDGER_COLUMNS)
    postings = postings.join(dates, "report_date", "left_semi")
    alloc = rp.allocate(postings, spec, dates)
    kopecks = stored(rp.kopecks_from_allocation(alloc, spec), "report_kopecks")
    report = rp.round_report(kopecks, spec)
    export.write_documents(export.xml_documents(kopecks, spec), f"{root}/documents").count()
    if archives is not None:
        contrib = contribution_totals(archives, spec.treasuries)
    else:
        contrib = spark.createDataFrame([], "report_date date, amount bigint")
    export.write_documents(export.html_documents(report, contrib, spec, as_of), f"{root}/documents").count()
    return report


def read_watermark(spark: SparkSession, root: str):
    """The largest ``loaded_at`` seen by earlier refreshes, or None on a first run."""
    try:
        seen = spark.read.schema("watermark timestamp").parquet(f"{root}/_watermark")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return seen.agg(F.max("watermark")).first()[0]


def refresh_reports(postings: DataFrame, spec: ReportSpec, root: str) -> DataFrame:
    """Recompute and replace the stored reports of dates that received postings since the last run.

    A date is affected when any of its postings has ``loaded_at`` after the
    stored watermark; its report is rebuilt from all of its postings. The new
    watermark is the largest ``loaded_at`` read. Returns the stored report.
    """
    spark = postings.sparkSession
    watermark = read_watermark(spark, root)
    fresh = postings if watermark is None else postings.filter(F.col("loaded_at") > F.lit(watermark))
    touched = fresh.groupBy("report_date").agg(F.max("loaded_at").alias("last_loaded"))
    touched = touched.cache()
    newest = touched.agg(F.max("last_loaded")).first()[0]
    if newest is not None:
        dates = touched.select("report_date")
        # The affected dates grow with the days covered; the join strategy is left to adaptive execution.
        affected = postings.join(dates, "report_date", "left_semi")
        ingest.write_by_date(rp.revenue_report(affected, spec, dates), f"{root}/report")
        spark.createDataFrame([(newest,)], "watermark timestamp").write.mode("append").parquet(f"{root}/_watermark")
    touched.unpersist()
    return read_report(spark, f"{root}/report", spec)


def read_report(spark: SparkSession, path: str, spec: ReportSpec) -> DataFrame:
    """A stored rounded report with its columns in report order."""
    cols = REPORT_COLUMNS_BASE + [name for name, _ in spec.column_defs] + ["styles"]
    df = spark.read.parquet(path)
    return df.withColumn("report_date", F.col("report_date").cast("date")).select(*cols)
