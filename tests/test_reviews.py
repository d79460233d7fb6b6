"""Review reports against plain-Python expectations."""

import collections
import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from revledger import jobs
from revledger.plans import report as rp
from revledger.plans import reviews
from revledger.sources.tables import read_table
from revledger.spec import ReportSpec

CELLS = reviews.CELLS


def test_report_changes_against_python(spark, odd):
    versions = collections.defaultdict(lambda: collections.defaultdict(lambda: [0] * 7))
    for r in read_table(spark, odd, "stored_reports").collect():
        row = versions[r.report_date, r.run_id][r.block, r.row_kind, r.row_id]
        for i, c in enumerate(CELLS):
            row[i] += r[c] or 0
    want = {}
    for date, run in versions:
        before = [x for d, x in versions if d == date and x < run]
        if before:
            old, new = versions[date, max(before)], versions[date, run]
            for key in old.keys() | new.keys():
                a, b = old.get(key, [0] * 7), new.get(key, [0] * 7)
                kind = "added" if key not in old else "removed" if key not in new else "changed"
                if kind != "changed" or a != b:
                    want[date, run, *key] = (max(before), kind, *[y - x for x, y in zip(a, b)], a[6], b[6])
    got = {
        (r.report_date, r.run_id, r.block, r.row_kind, r.row_id): (r.previous_run_id, r.change, *[r[c] for c in CELLS], r.old_total, r.new_total)
        for r in jobs.report_diff(spark, odd).collect()
    }
    assert got == want and want


def test_rule_change_preview_is_the_difference_of_two_runs(spark, odd):
    spec = ReportSpec.load(spark, odd)
    postings = read_table(spark, odd, "ledger_postings")
    book = read_table(spark, odd, "rule_book")
    proposal = reviews.with_coefs(book, {"0.85": "0.9", "0.15": "0.1"})

    def totals(rules):
        other = ReportSpec.from_frames(spec.treasuries, rules, spec.layout, spec.columns, spec.groups, spec.anchors, spec.styles)
        return {(r.report_date, r.line_code, r.district): r.amount for r in rp.allocate(postings, other).totals.collect()}

    now, then = totals(book), totals(proposal)
    want = {k: (now.get(k, 0), then.get(k, 0)) for k in now.keys() | then.keys() if now.get(k, 0) != then.get(k, 0)}
    got = {(r.report_date, r.line_code, r.district): (r.current_amount, r.proposed_amount) for r in jobs.rule_change_preview(spark, odd).collect()}
    assert got == want and want
    assert jobs.rule_change_preview(spark, odd, proposal=book).count() == 0


def test_double_counted_revenue_is_what_the_originals_lack(spark, odd):
    files = read_table(spark, odd, "statement_files")
    spec = ReportSpec.load(spark, odd)
    seen, originals = set(), []
    for r in sorted(files.select("file_id", "file_name", "modified", "content").collect(), key=lambda r: (r.modified, r.file_id)):
        if (r.file_name, bytes(r.content)) not in seen:
            seen.add((r.file_name, bytes(r.content)))
            originals.append(r.file_id)

    def totals(part):
        from revledger.plans.ingest import statement_postings

        found = rp.allocate(statement_postings(part, spec.treasuries).drop("district"), spec).totals
        return {(r.report_date, r.line_code, r.district): r.amount for r in found.collect()}

    every, once = totals(files), totals(files.filter(F.col("file_id").isin(originals)))
    got = {(r.report_date, r.line_code, r.district): (r.amount, r.corrected_amount) for r in jobs.double_counted_revenue(spark, odd).collect()}
    assert got and all(got[k] == (every[k], once.get(k, 0)) for k in got)
    assert {k for k in every if every[k] != once.get(k, 0)} <= got.keys()


def test_double_counted_revenue_gathers_no_files_in_one_row(spark, odd):
    plan = jobs.double_counted_revenue(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert "min(" in plan and "collect_list" not in plan


def test_monthly_report_against_python(spark, sf001):
    spec = ReportSpec.load(spark, sf001)
    daily = rp.report_kopecks(read_table(spark, sf001, "ledger_postings"), spec).filter("position <= 3").collect()
    got = {(r.month, r.block, r.position, r.column_name): r for r in jobs.monthly_revenue_report(spark, sf001).filter("position <= 3").collect()}

    def shown(amounts):
        amounts = list(amounts)
        return int((sum(amounts) / 100).quantize(Decimal(1), "ROUND_HALF_EVEN")) if amounts else None

    assert {(r.report_date.replace(day=1), r.block, r.position) for r in daily} == {k[:3] for k in got}
    for month, block, position in [(dt.date(2015, 3, 1), "main", 1), (dt.date(2016, 7, 1), "main", 3), (dt.date(2014, 2, 1), "footer", 2)]:
        rows = [r for r in daily if (r.block, r.position) == (block, position)]
        for c in ("d14", "total"):
            r = got[month, block, position, c]
            of = lambda year, first: shown(x[c] for x in rows if x.report_date.year == year and first <= x.report_date.month <= month.month)
            assert (r.month_amount, r.year_amount, r.last_year_amount) == (of(month.year, month.month), of(month.year, 1), of(month.year - 1, 1))


def test_merged_folder_report_over_one_folder(spark, sf001):
    files = read_table(spark, sf001, "statement_files")
    spec = ReportSpec.load(spark, sf001)
    every = reviews.merged_folder_report(files, spec)
    folder = every.groupBy("folder").agg(F.sum(F.abs("total")).alias("n")).orderBy(F.desc("n")).first().folder
    alone = reviews.merged_folder_report(files.filter(F.col("path").startswith(folder)), spec).filter(F.col("folder") == folder)
    want = sorted(map(tuple, every.filter(F.col("folder") == folder).collect()))
    assert sorted(map(tuple, alone.collect())) == want and any(r[-2] for r in want)
