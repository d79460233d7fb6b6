"""Physical-plan properties that matter at scale."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from revledger import jobs
from revledger.plans import ingest
from revledger.sources.tables import read_table


def plan_of(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_report_plan_is_broadcast_and_jvm_only(spark, sf001):
    plan = plan_of(jobs.revenue_report(spark, sf001))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "SortMergeJoin"):
        assert bad not in plan, bad
    assert "BroadcastHashJoin" in plan


def test_posting_scan_reads_only_needed_columns(spark, sf001):
    text = plan_of(jobs.line_totals(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas
    for s in schemas:
        assert "loaded_at" not in s and "source_file" not in s and "posting_id" not in s


def test_rule_match_joins_on_budget_and_chapter(spark, sf001):
    plan = plan_of(jobs.rule_match(spark, sf001))
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan


def test_statement_decoding_runs_without_python(spark, sf001):
    files = read_table(spark, sf001, "statement_files")
    treasuries = read_table(spark, sf001, "treasuries")
    plan = plan_of(ingest.statement_postings(files, treasuries))
    assert "Python" not in plan and "Nested" not in plan


def test_approx_quantiles_are_within_rank_tolerance(spark, sf01):
    got = {(r.budget, r.chapter): r for r in jobs.approx_amount_quantiles(spark, sf01).collect()}
    p = read_table(spark, sf01, "ledger_postings").filter(F.col("amount").isNotNull())
    exact = p.groupBy("budget", "chapter").agg(F.sort_array(F.collect_list("amount")).alias("v")).collect()
    assert len(exact) == len(got)
    for r in exact:
        g = got[(r.budget, r.chapter)]
        n = len(r.v)
        assert g.n == n
        for q, val in ((0.5, g.q50), (0.9, g.q90), (0.99, g.q99)):
            target = q * n
            ranks = [i + 1 for i, x in enumerate(r.v) if x == val]
            assert ranks, (r.budget, r.chapter, q)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_are_exact_top(spark, sf01):
    got = jobs.unmatched_code_heavy_hitters(spark, sf01).collect()
    u = jobs.unmatched_postings(spark, sf01).filter("reason = 'no_rule'")
    exact = (
        u.groupBy("budget", "chapter", "paragraph")
        .agg(F.coalesce(F.sum(F.abs(F.col("amount").cast("decimal(20,0)"))), F.lit(0)).alias("w"))
        .orderBy(F.desc("w"))
        .collect()
    )
    assert len(got) == min(20, len(exact))
    kth = exact[min(20, len(exact)) - 1].w
    weights = {(r.budget, r.chapter, r.paragraph): r.w for r in exact}
    for r in got:
        assert r.weight == weights[(r.budget, r.chapter, r.paragraph)]
        assert r.weight * 100 >= kth * 99


def test_scope_overlap_reads_file_bodies_once(spark, sf001):
    plan = plan_of(jobs.consolidated_scope_overlap(spark, sf001))
    assert len(re.findall(r"ReadSchema: struct<[^>]*content", plan)) == 1


def test_ingest_reads_file_bodies_once_for_postings_and_findings(spark, sf001):
    files = read_table(spark, sf001, "statement_files")
    plan = plan_of(ingest.read_statements(files, read_table(spark, sf001, "treasuries")))
    assert len(re.findall(r"ReadSchema: struct<[^>]*content", plan)) == 1
    assert "Python" not in plan and "Nested" not in plan
