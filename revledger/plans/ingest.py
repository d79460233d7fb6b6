"""Statement ingest: selected DBF files to a postings table, bad input quarantined.

Everything runs on executors with built-in expressions: name parsing, header
decoding, record slicing and amount parsing. Parallelism is per file, then per
record after the explode. Writes replace only the report dates they contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import folder_date
from ..operators.selection import taken_files, with_selection
from ..session import stored
from ..sources import dbf

POSTING_COLUMNS = [
    "file_id",
    "record_no",
    "report_date",
    "treasury",
    "district",
    "budget",
    "section",
    "chapter",
    "paragraph",
    "item",
    "amount",
    "deleted",
]
FINDING_COLUMNS = ["file_id", "record_no", "file_name", "reason"]


def read_statements(files: DataFrame, treasuries: DataFrame) -> DataFrame:
    """What selected statement files hold and what is wrong with them, in one pass over their bodies.

    One row per complete record of every taken file, with its posting fields, and one
    (``record_no`` -1) per finding about a whole file: unknown_treasury, invalid_date,
    bad_header, truncated. ``reason`` is null for records without a finding; blank_amount
    and bad_amount are found only in files that are at most truncated. ``landed`` is the
    day folder of the file.

    Findings and records of a file come out of one explode, so the plan has no self-join
    or union and runs unchanged on a stream of files.
    """
    s = with_selection(files, treasuries).filter("selected")
    kept = ["file_id", "file_name", "report_date", "treasury", "district", "budget"]
    s = s.select(*kept, "configured", "content", folder_date(F.col("path")).alias("landed"), *dbf.integrity_columns(F.col("content")))
    reasons = F.filter(
        F.array(
            F.when(~F.col("configured"), F.lit("unknown_treasury")),
            F.when(F.col("report_date").isNull(), F.lit("invalid_date")),
            F.when(~F.col("header_ok"), F.lit("bad_header")),
            F.when(F.coalesce(F.col("truncated"), F.lit(False)), F.lit("truncated")),
        ),
        lambda r: r.isNotNull(),
    )
    c, hl, rl = F.col("content"), F.col("header_length"), F.col("record_length")
    taken = F.col("configured") & F.col("report_date").isNotNull()
    count = F.when(taken, dbf.complete_records(F.length(c), hl, rl, F.col("record_count"))).otherwise(F.lit(0).cast("bigint"))

    def row(number, record, reason):
        return F.struct(number.cast("int").alias("record_no"), record.cast("binary").alias("record"), reason.cast("string").alias("finding"))

    none = F.lit(None)
    rows = F.concat(
        F.transform(reasons, lambda r: row(F.lit(-1), none, r)),
        F.transform(dbf.record_slices(c, hl, rl, count), lambda record, i: row(i, record, none)),
    )
    clean = F.forall(reasons, lambda r: r == F.lit("truncated"))
    s = s.select(*kept, "landed", clean.alias("clean"), F.inline(rows))
    reason = F.coalesce("finding", F.when(F.col("clean"), dbf.amount_problem(F.col("record"))))
    return s.select(*kept, "landed", "record_no", *dbf.posting_fields(F.col("record")), reason.alias("reason"))


def statement_postings(files: DataFrame, treasuries: DataFrame) -> DataFrame:
    """The postings of every taken file: complete records whose amount parses."""
    return read_statements(files, treasuries).filter("amount is not null").select(*POSTING_COLUMNS)


def posting_projection(files: DataFrame) -> DataFrame:
    """Typed fields of every record of every file whose name parses, selected or not."""
    from ..functions.codes import char_at, name_parses

    f = files.filter(name_parses(F.col("file_name")))
    r = dbf.dbf_records(f, keep=["file_name"])
    b = char_at(F.col("file_name"), 3)
    return r.select(
        "file_id",
        "record_no",
        F.when(b.rlike("^[0-9]$"), b.cast("int")).alias("budget"),
        *dbf.posting_fields(F.col("record")),
    )


def quarantine(files: DataFrame, treasuries: DataFrame) -> DataFrame:
    """Files and records of selected statements that the ingest leaves out, with the reason."""
    return read_statements(files, treasuries).filter("reason is not null").select(*FINDING_COLUMNS)


def write_by_date(df: DataFrame, path: str, dates: DataFrame | None = None) -> None:
    """Write partitioned by ``report_date``, replacing only the dates written.

    ``dates`` lists recomputed dates. Each gets one more row that is null but for its date,
    so a date that no longer has any rows is replaced as well; :func:`read_by_date` leaves
    these rows out.

    Rows are rebalanced by date first, so each date is written by few tasks
    into few files; adaptive execution splits a date that holds a large share
    of the rows instead of giving it to one task.
    """
    if dates is not None:
        df = df.unionByName(dates.select("report_date").distinct(), allowMissingColumns=True)
    write_parts(df, path, "report_date")


def write_parts(df: DataFrame, path: str, *parts: str) -> None:
    """Write partitioned by the columns ``parts``, replacing only their values that occur."""
    written = df.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    written.partitionBy(*parts).parquet(path)


def read_by_date(spark, path: str, columns: list[str]) -> DataFrame:
    """Read a table written by :func:`write_by_date` with its original column order."""
    df = spark.read.parquet(path)
    df = df.withColumn("report_date", F.col("report_date").cast("date")).select(*columns)
    return df.dropna("all", subset=[c for c in columns if c != "report_date"])


def store_statements(files: DataFrame, treasuries: DataFrame, root: str, dates: DataFrame) -> None:
    """Write the files' ``postings`` and ``quarantine`` under ``root``, decoding each file once.

    Postings replace those stored for ``dates``. Findings replace those of the landing days
    that the files came on. Each day also gets an empty row, so a day read again without
    findings keeps none.
    """
    read = stored(read_statements(files, treasuries), "statements")
    write_by_date(read.filter("amount is not null").select(*POSTING_COLUMNS), f"{root}/postings", dates)
    days = files.select(folder_date(F.col("path")).alias("landed")).distinct()
    found = read.filter("reason is not null").select(*FINDING_COLUMNS, "landed")
    write_parts(found.unionByName(days, allowMissingColumns=True), f"{root}/quarantine", "landed")


def read_quarantine(spark, path: str) -> DataFrame:
    """The findings stored by :func:`store_statements`."""
    return spark.read.parquet(path).select(*FINDING_COLUMNS).filter("reason is not null")


def deleted_record_audit(files: DataFrame, treasuries: DataFrame) -> DataFrame:
    """Per file, the ingested records flagged deleted and their money."""
    p = read_statements(files, treasuries).filter("amount is not null and deleted")
    return p.groupBy("file_id", "file_name").agg(
        F.count(F.lit(1)).alias("deleted_records"),
        F.sum(F.col("amount").cast("decimal(20,0)")).cast("decimal(38,0)").alias("deleted_amount"),
    )


def consolidated_scope_overlap(files: DataFrame, treasuries: DataFrame) -> DataFrame:
    """Consolidated treasuries whose state files of both scopes were taken for one date."""
    t = taken_files(files, treasuries).filter(F.col("consolidated") & (F.substring("file_name", 3, 1) == "0"))
    f = t.select("report_date", "treasury", "scope", dbf.ingested_amounts(F.col("content")).alias("amounts"))
    g = f.groupBy("report_date", "treasury").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.size("amounts")).cast("bigint").alias("records"),
        F.collect_set("scope").alias("scopes"),
    )
    return g.filter(F.array_contains("scopes", "0") & F.array_contains("scopes", "1")).select(
        "report_date", "treasury", "files", "records"
    )


def missing_statements(files: DataFrame, treasuries: DataFrame) -> DataFrame:
    """(date, treasury, budget 0/1) with no taken statement, for dates having any taken file."""
    from ..operators.layout import template_literal

    t = taken_files(files.select("file_id", "path", "file_name"), treasuries).select(
        "report_date", "treasury", F.substring("file_name", 3, 1).try_cast("int").alias("budget")
    )
    dates = t.select("report_date").distinct()
    combos = treasuries.select("treasury", F.col("district").cast("int").alias("district")).withColumn(
        "budgets", F.array(F.lit(0), F.lit(1))
    ).select("treasury", "district", F.explode("budgets").alias("budget"))
    structs = template_literal(combos, ["treasury", "budget", "district"])
    grid = dates.select("report_date", F.explode(F.array(*structs)).alias("c")).select(
        "report_date", "c.treasury", "c.budget", "c.district"
    )
    return grid.join(t.distinct(), ["report_date", "treasury", "budget"], "left_anti")


def file_reconciliation(files: DataFrame, treasuries: DataFrame) -> DataFrame:
    """Per taken statement file: records announced and complete, ingested and left out, money ingested.

    It ties the postings table back to the files it came from, one row per
    file and without exploding records: amounts are parsed and summed inside
    each file's row.
    """
    c = F.col("content")
    count, header_length, record_length = dbf.header_or_zeros(c)
    s = taken_files(files, treasuries).select(
        "file_id",
        "file_name",
        "report_date",
        "treasury",
        count.alias("record_count"),
        dbf.complete_records(F.length(c), header_length, record_length, count).alias("complete_records"),
        dbf.ingested_amounts(c).alias("amounts"),
    )
    ingested = F.size("amounts").cast("bigint")
    zero = F.lit(0).cast("decimal(38,0)")
    return s.select(
        "file_id",
        "file_name",
        "report_date",
        "treasury",
        "record_count",
        "complete_records",
        ingested.alias("ingested_records"),
        (F.col("complete_records") - ingested).alias("skipped_records"),
        F.aggregate("amounts", zero, lambda acc, x: (acc + x).cast("decimal(38,0)")).alias("ingested_amount"),
    )
