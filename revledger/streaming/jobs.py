"""Streaming versions of the ingest, totals, report and alert jobs.

Sinks:

* decoded postings, quarantine findings and alerts are stateless and use
  Spark's Parquet file sink, which is exactly-once with the checkpoint;
* running totals and reports use a stateful aggregation in update mode and keep
  stores partitioned by ``report_date``. A micro-batch reads and replaces only the
  dates it touches, and replaying it leaves the stores as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.money import KOPECKS
from ..operators.contributions import daily_totals
from ..operators.postings import with_district
from ..operators.rules import flatten_rules, join_terms
from ..operators.selection import unknown_treasuries
from ..plans import ingest, publish
from ..plans import report as rp
from ..sources.archives import archive_entries
from ..spec import ReportSpec

LINE_KEY = ["report_date", "line_code", "district"]
#: A date's totals are kept twice, in the slots 0 and 1: as of the last batch that touched it, and the one before.
TOTALS = "line_code string, district int, amount decimal(38,6), batch_id long, report_date date, slot int"
CONTRIBUTIONS = "amount long, report_date date"


def table_glob(folder: str, name: str) -> str:
    """A file-source glob matching exactly the table file ``<folder>/<name>.parquet``.

    File stream sources read directories or globs; a one-alternative brace
    glob lets a single Parquet file be consumed as a stream.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing under ``path`` (a folder or a glob), schema taken from them."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_statement_ingest(
    files: DataFrame, treasuries: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Decode landed statement files into ``root/postings`` and ``root/quarantine``."""
    postings = ingest.statement_postings(files, treasuries)
    q1 = _trigger(
        postings.writeStream.format("parquet")
        .partitionBy("report_date")
        .option("checkpointLocation", f"{checkpoint}/postings"),
        available_now,
    ).start(f"{root}/postings")
    q2 = _trigger(
        ingest.quarantine(files, treasuries).writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine"),
        available_now,
    ).start(f"{root}/quarantine")
    return [q1, q2]


def start_unknown_treasury_alerts(
    files: DataFrame, treasuries: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Emit each landed, selected file of an unconfigured treasury once into ``root/alerts``."""
    alerts = unknown_treasuries(files, treasuries)
    return _trigger(
        alerts.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/alerts"), available_now
    ).start(f"{root}/alerts")


def _newest(totals: DataFrame) -> DataFrame:
    """The last stored amount of every key. A key that a date once had is in all its later versions."""
    return totals.groupBy(*LINE_KEY).agg(F.max_by("amount", "batch_id").alias("amount"))


def replace_totals(changed: DataFrame, path: str, batch_id: int, days: list) -> None:
    """Bring the totals of ``days`` up to date with a batch's changed amounts.

    Each date's new version goes to the slot that does not hold the version before this
    batch. So that version outlives a stop in the middle of writing, and a replayed batch
    starts from it again.
    """
    spark = changed.sparkSession
    before = spark.createDataFrame([], TOTALS)
    if batch_id:
        before = spark.read.schema(TOTALS).parquet(path).where(F.col("report_date").isin(days) & (F.col("batch_id") < batch_id))
    slots = before.groupBy("report_date").agg((1 - F.max_by("slot", "batch_id")).alias("slot"))
    changed = changed.select(*LINE_KEY, "amount", F.lit(batch_id).cast("long").alias("batch_id"))
    merged = _newest(before.select(*changed.columns).unionByName(changed)).withColumn("batch_id", F.lit(batch_id).cast("long"))
    merged = merged.join(slots, "report_date", "left").fillna(0, ["slot"])
    ingest.write_parts(merged, path, "report_date", "slot")


def running_line_totals(postings: DataFrame, spec: ReportSpec) -> DataFrame:
    """Stateful per-(date, line, district) totals; unmatched rows keep their date as a null line."""
    terms = flatten_rules(spec.rule_book)
    p = with_district(
        postings.select("report_date", "treasury", "budget", "section", "chapter", "paragraph", "item", "amount"),
        spec.treasuries,
        "left",
    )
    m = join_terms(p, terms, "left")
    weighted = (F.col("amount").cast("decimal(20,0)") * F.col("coef")).cast(KOPECKS)
    m = m.select(
        "report_date", "line_code", F.when(F.col("line_code").isNotNull(), F.col("district")).alias("district"), weighted.alias("amount")
    )
    return m.groupBy(*LINE_KEY).agg(F.sum("amount").cast(KOPECKS).alias("amount"))


def start_line_totals(
    postings: DataFrame, spec: ReportSpec, root: str, checkpoint: str, with_report: bool = False, available_now: bool = True
) -> StreamingQuery:
    """Keep line totals (and optionally every touched date's report) current as postings arrive."""

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        days = [r.report_date for r in batch.select("report_date").distinct().collect()]
        replace_totals(batch, f"{root}/line_totals", batch_id, days)
        if with_report and days:
            touched = batch.select("report_date").distinct()
            totals = current_line_totals(batch.sparkSession, root).where(F.col("report_date").isin(days))
            alloc = rp.Allocation(sums=None, spine=touched, weighted=None, totals=totals)
            ingest.write_by_date(rp.report_from_allocation(alloc, spec), f"{root}/report")
        batch.unpersist()

    writer = running_line_totals(postings, spec).writeStream.outputMode("update").foreachBatch(publish_batch)
    writer = writer.option("checkpointLocation", f"{checkpoint}/line_totals")
    return _trigger(writer, available_now).start()


def current_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Line totals as of the last completed batch."""
    current = _newest(spark.read.schema(TOTALS).parquet(f"{root}/line_totals"))
    return current.filter(F.col("line_code").isNotNull()).select(
        *LINE_KEY, F.coalesce("amount", F.lit(0).cast(KOPECKS)).alias("amount")
    )


def current_report(spark: SparkSession, root: str, spec: ReportSpec) -> DataFrame:
    """Every date's report as last published."""
    return publish.read_report(spark, f"{root}/report", spec)


def start_contribution_totals(
    archives: DataFrame, treasuries: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep each date's contribution total current as archives land."""

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        ingest.write_parts(batch, f"{root}/contribution_totals", "report_date")

    totals = daily_totals(archive_entries(archives), treasuries)
    writer = totals.writeStream.outputMode("update").foreachBatch(publish_batch)
    return _trigger(writer.option("checkpointLocation", f"{checkpoint}/contributions"), available_now).start()


def current_contribution_totals(spark: SparkSession, root: str) -> DataFrame:
    """Contribution totals as of the last completed batch."""
    return spark.read.schema(CONTRIBUTIONS).parquet(f"{root}/contribution_totals").select("report_date", "amount")


def run(queries, wait: bool = True):
    """Wait for available-now queries to finish, raising their error if any."""
    for q in queries if isinstance(queries, list) else [queries]:
        _run(q, wait)
