import tempfile
import xml.etree.ElementTree as ET
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from revledger.plans import export, ingest, publish
from revledger.plans import report as rp
from revledger.sources.tables import read_table
from revledger.spec import ReportSpec
from tests import golden


def test_snapshot_rerun_replaces_only_its_dates(spark, sf001):
    root = tempfile.mkdtemp(prefix="snapshot-")
    postings = read_table(spark, sf001, "ledger_postings")
    spec = ReportSpec.load(spark, sf001)
    first = {tuple(r) for r in publish.ledger_snapshot(postings, spec, root).collect()}
    dates = sorted({r[0] for r in first})
    target = dates[:3]
    doubled = postings.withColumn("amount", F.col("amount") * 2)
    second = {tuple(r) for r in publish.ledger_snapshot(doubled, spec, root, target).collect()}
    untouched = {r for r in first if r[0] not in target}
    assert untouched <= second
    changed = {r for r in second if r[0] in target}
    assert changed == {(d, c, k, a * 2) for d, c, k, a in first if d in target}


def test_refresh_in_two_runs_equals_full_report(spark, sf001):
    root = tempfile.mkdtemp(prefix="refresh-")
    postings = read_table(spark, sf001, "ledger_postings")
    spec = ReportSpec.load(spark, sf001)
    cut = postings.agg(F.expr("percentile_approx(loaded_at, 0.6)")).first()[0]
    publish.refresh_reports(postings.filter(F.col("loaded_at") <= F.lit(cut)), spec, root)
    assert publish.read_watermark(spark, root) == postings.filter(F.col("loaded_at") <= F.lit(cut)).agg(F.max("loaded_at")).first()[0]
    stored = publish.refresh_reports(postings, spec, root)
    want = rp.revenue_report(postings, spec)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, want.collect()))
    assert publish.read_watermark(spark, root) == postings.agg(F.max("loaded_at")).first()[0]


def test_xml_documents_round_trip(spark):
    postings, spec = golden.build(spark)
    k = rp.kopecks_from_allocation(rp.allocate(postings, spec), spec)
    doc = export.xml_documents(k, spec).first()
    assert doc.file_name == "2015/bank0513.xml"
    root = ET.fromstring(bytes(doc.content))
    assert root.tag == "bank" and root.findtext("bank_date") == "20150513"
    lines = root.find("data").findall("line")
    assert len(lines) == 10
    assert lines[0].findtext("name") == "Income <levy>"
    assert Decimal(lines[0].findtext("raj83")) == Decimal("3750.25")
    assert Decimal(lines[3].findtext("raj87")) == Decimal("150")


def test_html_documents_and_writer(spark):
    postings, spec = golden.build(spark)
    report = rp.revenue_report(postings, spec)
    contrib = spark.createDataFrame([(golden.DAY, 123456789)], "report_date date, amount bigint")
    docs = export.html_documents(report, contrib, spec, as_of="2015-05-14")
    page = docs.first()
    assert page.file_name == "2015/bank0513.html"
    html = page.content
    assert "14.05.2015" in html and "13.05.2015" in html
    assert "Income &lt;levy&gt;" in html and '<tr class="single italic">' in html
    assert "1 234 568" in html
    assert html.index('class="report"') < html.index('class="footer"')
    out = tempfile.mkdtemp(prefix="docs-")
    written = export.write_documents(docs, out).collect()
    assert [w.file_name for w in written] == ["2015/bank0513.html"]
    assert (Path(out) / "2015" / "bank0513.html").read_text(encoding="utf-8") == html


def test_report_from_files_matches_ingested_postings(spark, sf001):
    root = tempfile.mkdtemp(prefix="from-files-")
    spec = ReportSpec.load(spark, sf001)
    files = read_table(spark, sf001, "statement_files")
    archives = read_table(spark, sf001, "contribution_archives")
    report = publish.report_from_files(spark, files, archives, spec, root, as_of="2020-01-01")
    rows = report.collect()
    dates = {r.report_date for r in rows}
    assert len(rows) == len(dates) * spec.memo("report_template", lambda: None)[0].count()
    docs = list(Path(root, "documents").rglob("*.html"))
    assert len(docs) == len(dates) and len(list(Path(root, "documents").rglob("*.xml"))) == len(dates)
    assert ingest.read_quarantine(spark, f"{root}/quarantine").count() == ingest.quarantine(files, spec.treasuries).count()


def test_second_batch_leaves_the_first_ones_documents_and_findings(spark, sf001):
    root = tempfile.mkdtemp(prefix="batches-")
    spec = ReportSpec.load(spark, sf001)
    files = read_table(spark, sf001, "statement_files").withColumn("year", F.regexp_extract("path", "year=([0-9]+)", 1))
    early = files.filter("year < '2015'")
    late = files.filter("year > '2015'")
    publish.report_from_files(spark, early, None, spec, root, as_of="2020-01-01")
    pages = {p: p.read_bytes() for p in Path(root, "documents").rglob("*.html")}
    findings = {tuple(r) for r in ingest.read_quarantine(spark, f"{root}/quarantine").collect()}
    report = publish.report_from_files(spark, late, None, spec, root, as_of="2020-01-01").collect()
    assert pages and all(p.read_bytes() == content for p, content in pages.items())
    assert findings <= {tuple(r) for r in ingest.read_quarantine(spark, f"{root}/quarantine").collect()}
    assert {r.report_date.year for r in report} == {2016}


def test_recomputed_date_without_matches_keeps_no_totals(spark):
    root = tempfile.mkdtemp(prefix="emptied-")
    postings, spec = golden.build(spark)
    assert publish.ledger_snapshot(postings, spec, root).count() > 0
    unmatched = postings.withColumn("chapter", F.lit("none"))
    assert publish.ledger_snapshot(unmatched, spec, root, [golden.DAY]).count() == 0
