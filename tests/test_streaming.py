"""Restart tests: a stream consuming files in several runs equals the batch job."""

import tempfile
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from revledger.operators.contributions import contribution_totals
from revledger.operators.selection import unknown_treasuries
from revledger.plans import ingest
from revledger.plans import report as rp
from revledger.sources.tables import read_table
from revledger.spec import ReportSpec
from revledger.streaming import jobs as sj


def _land(df, folder, parts, start):
    """Write ``parts`` slices of ``df`` as separate files into a landing folder."""
    for i in range(parts):
        df.filter(F.col("_slice") == start + i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)


def _sliced(df, key, n):
    return df.withColumn("_slice", F.abs(F.xxhash64(key)) % n)


def test_statement_stream_survives_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    files = _sliced(read_table(spark, sf001, "statement_files"), "file_id", 4)
    treasuries = read_table(spark, sf001, "treasuries")
    landing = f"{work}/landing"
    _land(files, landing, 2, 0)
    sj.run(sj.start_statement_ingest(sj.file_stream(spark, landing, 1), treasuries, f"{work}/out", f"{work}/ckpt"))
    _land(files, landing, 2, 2)
    sj.run(sj.start_statement_ingest(sj.file_stream(spark, landing, 1), treasuries, f"{work}/out", f"{work}/ckpt"))
    got = ingest.read_by_date(spark, f"{work}/out/postings", ingest.POSTING_COLUMNS)
    want = ingest.statement_postings(read_table(spark, sf001, "statement_files"), treasuries)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_report_stream_with_late_rows(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-report-")
    postings = read_table(spark, sf001, "ledger_postings")
    spec = ReportSpec.load(spark, sf001)
    # Late rows (loaded long after their date) land in the last slice.
    late = F.datediff(F.to_date("loaded_at"), F.col("report_date")) > 1
    sliced = postings.withColumn("_slice", F.when(late, F.lit(2)).otherwise(F.abs(F.xxhash64("posting_id")) % 2))
    landing = f"{work}/landing"
    _land(sliced, landing, 2, 0)
    q = sj.start_line_totals(sj.file_stream(spark, landing, 1), spec, f"{work}/out", f"{work}/ckpt", with_report=True)
    sj.run(q)
    _land(sliced, landing, 1, 2)
    q = sj.start_line_totals(sj.file_stream(spark, landing, 1), spec, f"{work}/out", f"{work}/ckpt", with_report=True)
    sj.run(q)
    got = sj.current_report(spark, f"{work}/out", spec)
    want = rp.revenue_report(postings, spec)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    totals = sj.current_line_totals(spark, f"{work}/out")
    want_totals = rp.allocate(postings, spec).totals
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, want_totals.collect()))


def test_contribution_stream_survives_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-contributions-")
    archives, treasuries = read_table(spark, sf001, "contribution_archives"), read_table(spark, sf001, "treasuries")
    # Archives of a date land in different batches, before and after the restart.
    sliced, landing = _sliced(archives, "archive_id", 3), f"{work}/landing"
    for parts, start in ((2, 0), (1, 2)):
        _land(sliced, landing, parts, start)
        sj.run(sj.start_contribution_totals(sj.file_stream(spark, landing, 1), treasuries, f"{work}/out", f"{work}/ckpt"))
    got = sj.current_contribution_totals(spark, f"{work}/out").collect()
    assert sorted(got, key=str) == sorted(contribution_totals(archives, treasuries).collect(), key=str)


def test_alert_stream_survives_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-alerts-")
    files, treasuries = read_table(spark, sf001, "statement_files"), read_table(spark, sf001, "treasuries")
    sliced, landing = _sliced(files, "file_id", 2), f"{work}/landing"
    for start in (0, 1):
        _land(sliced, landing, 1, start)
        sj.run(sj.start_unknown_treasury_alerts(sj.file_stream(spark, landing, 1), treasuries, f"{work}/out", f"{work}/ckpt"))
    got = spark.read.parquet(f"{work}/out/alerts").collect()
    assert got and sorted(got) == sorted(unknown_treasuries(files, treasuries).collect())


def test_replayed_batch_changes_no_totals(spark):
    path = tempfile.mkdtemp(prefix="stream-replay-")
    day, other = date(2015, 5, 13), date(2015, 5, 14)

    def batch(batch_id, *rows):
        changed = spark.createDataFrame([(d, line, 14, Decimal(x)) for d, line, x in rows], "report_date date, line_code string, district int, amount decimal(38,6)")
        sj.replace_totals(changed, f"{path}/line_totals", batch_id, sorted({r[0] for r in rows}))
        return {(r.report_date, r.line_code): int(r.amount) for r in sj.current_line_totals(spark, path).collect()}

    batch(0, (day, "a", 1), (day, "b", 2), (other, "a", 5))
    batch(1, (day, "a", 3))
    want = {(day, "a"): 3, (day, "b"): 7, (other, "a"): 5}
    assert batch(2, (day, "b", 7)) == want
    assert batch(2, (day, "b", 7)) == want
    assert batch(3, (day, "c", 1)) == want | {(day, "c"): 1}
