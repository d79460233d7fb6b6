from decimal import Decimal

from revledger.plans import report as rp
from tests import golden


def test_golden_report(spark):
    postings, spec = golden.build(spark)
    rows = rp.revenue_report(postings, spec).orderBy("block", "position").collect()
    main = [(r.position, r.row_id, r.d83, r.d87, r.north, r.d18, r.total, r.styles) for r in rows if r.block == "main"]
    footer = [(r.position, r.row_id, r.d83, r.d87, r.north, r.d18, r.total, r.styles) for r in rows if r.block == "footer"]
    assert main == golden.EXPECTED_MAIN
    assert footer == golden.EXPECTED_FOOTER
    labels = {r.row_id: r.label for r in rows}
    assert labels["L10"] == "Income <levy>" and labels["state"] == "STATE"


def test_golden_kopecks(spark):
    postings, spec = golden.build(spark)
    k = {r.row_id: r.d83 for r in rp.report_kopecks(postings, spec).collect()}
    for row_id, value in golden.EXPECTED_KOPECKS.items():
        assert k[row_id] == Decimal(value)


def test_row_count_is_dates_times_rows(spark):
    postings, spec = golden.build(spark)
    more = postings.unionByName(postings.withColumn("report_date", postings.report_date + 1))
    assert rp.revenue_report(more, spec).count() == 2 * (len(golden.EXPECTED_MAIN) + len(golden.EXPECTED_FOOTER))


def test_date_without_matches_gets_zero_report(spark):
    postings, spec = golden.build(spark)
    lone = postings.filter("chapter = '9999'")
    rows = rp.revenue_report(lone, spec).collect()
    assert len(rows) == len(golden.EXPECTED_MAIN) + len(golden.EXPECTED_FOOTER)
    assert all(r.total == 0 for r in rows)


def test_result_ignores_partitioning(spark):
    postings, spec = golden.build(spark)
    a = sorted(map(tuple, rp.revenue_report(postings, spec).collect()))
    b = sorted(map(tuple, rp.revenue_report(postings.repartition(7), spec).collect()))
    assert a == b
