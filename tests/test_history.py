"""Reports over time against plain Python and against the report itself."""

import collections
import datetime as dt
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revledger import jobs
from revledger.plans import export, history, imports
from revledger.plans import report as rp
from revledger.sources.tables import read_table
from revledger.spec import ReportSpec


@pytest.fixture(scope="module")
def spec(spark, odd):
    return ReportSpec.load(spark, odd)


@pytest.fixture(scope="module")
def totals(spark, odd):
    """Line totals by date, line and district."""
    return {(r.report_date, r.line_code, r.district): r.amount for r in jobs.line_totals(spark, odd).collect()}


@pytest.fixture(scope="module")
def report_days(spark, odd):
    return sorted(r[0] for r in read_table(spark, odd, "ledger_postings").select("report_date").distinct().collect())


def test_reports_as_of_equal_reports_over_what_was_known(spark, odd, spec):
    postings = read_table(spark, odd, "ledger_postings")
    days = [dt.date(2015, 4, 1), dt.date(2014, 3, 5), dt.date(2015, 4, 1), dt.date(2099, 1, 1), dt.date(2000, 1, 1)]
    found = collections.defaultdict(list)
    for r in history.report_as_of(postings, spec, days).collect():
        found[r.cut_off].append(tuple(r)[1:])
    assert found.keys() == {days[0], days[1], days[3]}
    for day, rows in found.items():
        known = postings.filter(F.col("loaded_at") < F.lit(str(day)).cast("timestamp_ntz"))
        assert sorted(rows) == sorted(map(tuple, rp.revenue_report(known, spec).collect()))
    with pytest.raises(ValueError, match="no cut-off"):
        history.report_as_of(postings, spec, [])


def test_outliers_against_the_statistics_module(spark, odd, totals, report_days):
    daily = collections.defaultdict(Decimal)
    for (day, line, _), amount in totals.items():
        daily[line, day] += amount
    want = []
    for line in {line for _, line, _ in totals}:
        amounts = [daily[line, day] for day in report_days]
        for i in range(31, len(amounts)):
            median = statistics.median(amounts[i - 31 : i])
            spread = statistics.median(abs(x - median) for x in amounts[i - 31 : i])
            if spread > 0 and abs(amounts[i] - median) > 10 * spread:
                want.append((report_days[i], line, amounts[i], median, spread))
    assert sorted(map(tuple, jobs.revenue_outliers(spark, odd).collect())) == sorted(want) and want


def test_plan_fulfilment_against_python(spark, odd, totals, report_days):
    plan = [r for r in read_table(spark, odd, "revenue_plan").collect()]
    month = lambda day: day.replace(day=1)
    months = sorted({month(d) for d in report_days})
    actual = collections.defaultdict(Decimal)
    for (day, line, district), amount in totals.items():
        actual[month(day), line, district] += amount
    want = {}
    for m in months:
        end = (m + dt.timedelta(days=32)).replace(day=1)
        latest = {}
        for r in plan:
            if r.month.year == m.year and r.month <= m and r.approved_on < end:
                key = (r.month, r.line_code, r.district)
                latest[key] = max(latest.get(key, (dt.date.min, 0, None)), (r.approved_on, r.plan_no, r.amount), key=lambda x: x[:2])
        planned = {k: v[2] for k, v in latest.items() if v[2] is not None}
        past = {k: v for k, v in actual.items() if k[0].year == m.year and k[0] <= m}
        for line, district in {k[1:] for k in planned} | {k[1:] for k in past}:
            of = lambda table: [v for k, v in table.items() if k[1:] == (line, district)]
            sums = (planned.get((m, line, district), 0), past.get((m, line, district), 0), sum(of(planned)), sum(of(past)))
            want[m, line, district] = sums
    found = jobs.plan_fulfilment_report(spark, odd).collect()
    assert {(r.month, r.line_code, r.district): tuple(r)[3:7] for r in found} == want
    for r in found:
        assert r.percent is None if r.year_plan == 0 else r.percent == pytest.approx(float(100 * r.year_actual / r.year_plan))


def test_forecasts_beat_repeating_the_year_before(spark, sf01):
    amounts = collections.defaultdict(Decimal)
    for r in jobs.line_totals(spark, sf01).collect():
        amounts[r.line_code, r.report_date.replace(day=1)] += r.amount
    rows = jobs.revenue_forecast(spark, sf01).collect()
    last = max(m for _, m in amounts)
    lines = {line for line, _ in amounts}
    assert len(rows) == 24 * len(lines) == len({(r.line_code, r.month) for r in rows})
    known = [r for r in rows if r.month <= last]
    assert len(known) == 12 * len(lines) and all(r.actual is None and r.forecast is not None for r in rows if r.month > last)
    assert all(r.actual == amounts[r.line_code, r.month] for r in known)
    error = sum(abs(r.forecast - float(r.actual)) for r in known)
    naive = sum(abs(amounts[r.line_code, r.month.replace(year=r.month.year - 1)] - r.actual) for r in known)
    assert error < 0.9 * float(naive)
    # What is said about the last year doesn't change with that year's postings.
    spec, postings = ReportSpec.load(spark, sf01), read_table(spark, sf01, "ledger_postings")
    late = F.col("report_date") > F.lit(last - dt.timedelta(days=330))
    changed = postings.withColumn("amount", F.when(late, 7).otherwise(F.col("amount")))
    again = {(r.line_code, r.month): r.forecast for r in history.revenue_forecast(changed, spec).collect()}
    assert all(again[r.line_code, r.month] == r.forecast for r in known)


def test_published_reports_read_back(spark, odd, spec, tmp_path):
    kopecks = rp.kopecks_from_allocation(rp.allocate(read_table(spark, odd, "ledger_postings"), spec), spec)
    kopecks = kopecks.filter("report_date < '2014-03-01'").persist()
    export.write_documents(export.xml_documents(kopecks, spec), str(tmp_path / "in")).count()
    whole = next((tmp_path / "in").rglob("*.xml")).read_bytes()
    # Made-up damage: cut off at several places, and files that are no report.
    for name, content in {"a.xml": whole[:-9], "b.xml": whole[: len(whole) // 2], "c.txt": b"notes", "e.xml": b"<bank><data/></bank>"}.items():
        (tmp_path / "in" / name).write_bytes(content)
    found = imports.import_reports(spark, str(tmp_path / "in"), spec, str(tmp_path / "out"))
    main = kopecks.filter("block = 'main'").select(*found.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, main.collect())) and main.count()
    damaged = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert sorted(r.path[-5:] for r in damaged) == ["a.xml", "b.xml", "c.txt", "e.xml"]


def test_distinct_codes_against_sets(spark, odd):
    rows = read_table(spark, odd, "ledger_postings").select("report_date", "budget", "section", "chapter", "paragraph", "item").collect()
    days = [r.report_date for r in rows]
    own = (dt.date(2014, 2, 3), dt.date(2015, 5, 6))
    for spans in (None, [own, own, (own[0], own[0]), (dt.date(1990, 1, 1), dt.date(1991, 1, 1))]):
        want = collections.defaultdict(set)
        for r in rows:
            for a, b in spans or history.quarters_and_years(min(days), max(days)):
                if a <= r.report_date <= b:
                    want[a, b, r.budget].add(tuple(x or "" for x in r[2:]))
        found = {(r.first_day, r.last_day, r.budget): r.codes for r in jobs.distinct_code_history(spark, odd, spans).collect()}
        assert found.keys() == want.keys() and want
        assert all(found[k] == pytest.approx(len(codes), rel=0.06) for k, codes in want.items())
    with pytest.raises(ValueError, match="no spans"):
        history.distinct_codes(history.code_sketches(read_table(spark, odd, "ledger_postings")), [])


def test_quarters_and_years():
    spans = history.quarters_and_years(dt.date(2015, 12, 31), dt.date(2016, 4, 1))
    assert [(str(a), str(b)) for a, b in spans] == [
        ("2015-10-01", "2015-12-31"),
        ("2015-01-01", "2015-12-31"),
        ("2016-01-01", "2016-03-31"),
        ("2016-04-01", "2016-06-30"),
        ("2016-01-01", "2016-12-31"),
    ]
