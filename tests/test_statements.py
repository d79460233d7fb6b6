import datetime as dt

from pyspark.sql import functions as F

from revledger.operators.selection import statement_selection, unknown_treasuries
from revledger.plans import ingest
from revledger.sources import dbf
from revledger.sources.landing import file_catalog, malformed_file_names
from tests import fixtures as fx

BASE = "/landing/year=2015/day=0513/batch=000/"


def landing(spark):
    good = fx.dbf(
        [
            fx.record("3", "11010100", "10001"),
            fx.record("1", "11020401", "-100", deleted=True),
            fx.record("1", "11020100", "", filler=b"\xc0\xe1" * 5 + b"0"),  # legacy bytes in an unused field
            fx.record("3", "11010800", "12x4"),
        ]
    )
    wide = fx.dbf([fx.record("3", "11010100", "7") + b"EXTRA123"], record_length=64, eof=False)
    short = fx.dbf([fx.record("3", "11010100", "5"), fx.record("3", "11010100", "6")], count=3)
    rows = [
        fx.file_row(1, BASE + "FT0105D1.022", good),
        fx.file_row(2, BASE + "FT0105d2.025", wide),
        fx.file_row(3, BASE + "FT0105D3.025", short),
        fx.file_row(4, BASE + "FT010UD1.022", good),  # month 30 does not exist
        fx.file_row(5, BASE + "FT0105D1.999", good),  # treasury not configured
        fx.file_row(6, BASE + "FT0115D1.022", good),  # kind 1: not a statement
        fx.file_row(7, BASE + "FT0005D1.097", fx.dbf([fx.record("1", "11020100", "40")])),  # consolidated, scope 0
        fx.file_row(8, BASE + "FT1005D1.097", fx.dbf([])),  # consolidated local budget, scope 0, no records
        fx.file_row(9, BASE + "FT0105D1.097", fx.dbf([fx.record("1", "11020100", "2")])),  # consolidated state, scope 1
        fx.file_row(10, BASE + "readme.txt", b"not a statement"),
        fx.file_row(11, BASE + "FT01", b"\x03s\x01"),
        fx.file_row(12, BASE + "resent/FT0105D1.022", good),
    ]
    files = spark.createDataFrame(rows, fx.FILE_SCHEMA)
    treasuries = spark.createDataFrame(
        [("022", 83, None), ("025", 87, False), ("097", 18, True)], "treasury string, district int, consolidated boolean"
    )
    return files, treasuries


def test_catalog_and_names(spark):
    files, _ = landing(spark)
    cat = {r.file_id: r for r in file_catalog(files).collect()}
    assert cat[1].report_date == dt.date(2015, 5, 13) and cat[1].treasury == "022" and cat[1].budget == 0
    assert cat[2].report_date == dt.date(2015, 5, 13)
    assert cat[4].report_date is None and cat[4].parses
    assert not cat[10].parses and cat[10].treasury is None
    reasons = {(r.file_id, r.reason) for r in malformed_file_names(files).collect()}
    assert (4, "invalid_date") in reasons and (10, "unparsed_name") in reasons and (11, "unparsed_name") in reasons
    assert not any(fid == 1 for fid, _ in reasons)


def test_selection_rules(spark):
    files, treasuries = landing(spark)
    sel = {r.file_id: r.selected for r in statement_selection(files, treasuries).collect()}
    assert sel[1] and sel[2] and sel[5] and sel[7] and sel[8] and sel[9]
    assert not sel[6]
    assert 10 not in sel and 11 not in sel
    assert [r.file_id for r in unknown_treasuries(files, treasuries).collect()] == [5]


def test_records_and_projection(spark):
    files, _ = landing(spark)
    recs = dbf.dbf_records(files.filter("file_id in (1, 2, 3)")).collect()
    by_file = {}
    for r in recs:
        by_file.setdefault(r.file_id, []).append(r)
    assert len(by_file[1]) == 4 and len(by_file[2]) == 1 and len(by_file[3]) == 2
    assert len(by_file[2][0].record) == 64
    fields = dbf.dbf_fields(files.filter("file_id = 1")).orderBy("field_no").collect()
    assert [(f.name, f.type, f.width) for f in fields] == [(n, t, w) for n, t, w in fx.FIELDS]


def test_ingest_and_quarantine(spark):
    files, treasuries = landing(spark)
    got = ingest.statement_postings(files, treasuries).collect()
    keys = sorted((r.file_id, r.record_no) for r in got)
    # file 1 and its resent copy keep records 0 and 1 (blank and bad amounts left out)
    assert keys == [(1, 0), (1, 1), (2, 0), (3, 0), (3, 1), (7, 0), (9, 0), (12, 0), (12, 1)]
    one = {r.record_no: r for r in got if r.file_id == 1}
    assert one[0].amount == 10001 and one[0].chapter == "1101" and one[0].paragraph == "01" and one[0].district == 83
    assert one[1].deleted and one[1].amount == -100 and one[1].section == "1"
    q = {(r.file_id, r.record_no, r.reason) for r in ingest.quarantine(files, treasuries).collect()}
    assert (1, 2, "blank_amount") in q and (1, 3, "bad_amount") in q
    assert (3, -1, "truncated") in q and (4, -1, "invalid_date") in q and (5, -1, "unknown_treasury") in q
    assert not any(fid in (10, 11) for fid, _, _ in q)


def test_integrity(spark):
    files, _ = landing(spark)
    rep = {r.file_id: r for r in dbf.integrity(files).collect()}
    assert rep[1].header_ok and rep[1].eof_marker and not rep[1].truncated and rep[1].complete_records == 4
    assert rep[3].truncated and rep[3].complete_records == 2
    assert not rep[2].eof_marker
    assert not rep[11].header_ok and rep[11].record_count is None


def test_file_reconciliation_ties_to_postings(spark):
    files, treasuries = landing(spark)
    rec = {r.file_id: r for r in ingest.file_reconciliation(files, treasuries).collect()}
    posted = {}
    for r in ingest.statement_postings(files, treasuries).collect():
        n, a = posted.get(r.file_id, (0, 0))
        posted[r.file_id] = (n + 1, a + r.amount)
    assert set(rec) == {1, 2, 3, 7, 8, 9, 12}
    for fid, r in rec.items():
        n, a = posted.get(fid, (0, 0))
        assert r.ingested_records == n and r.ingested_amount == a
    assert rec[1].skipped_records == 2 and rec[3].record_count == 3 and rec[3].complete_records == 2
    assert rec[8].complete_records == 0 and rec[8].ingested_amount == 0
