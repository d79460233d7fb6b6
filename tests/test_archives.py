import datetime as dt
import zipfile

import pytest

from revledger.operators.contributions import (
    contribution_archive_validation,
    contribution_by_treasury,
    contribution_total,
    contribution_totals,
)
from revledger.sources.archives import _entries, contribution_records, zip_members
from tests import fixtures as fx


def archives(spark):
    a1 = fx.zip_bytes({"ev05130.022": fx.member(["100", " -40", "x"]), "ev05131.999": fx.member(["5"]), "ev05132.025": fx.member([])})
    a2 = fx.zip_bytes({"ev05140.097": fx.member(["0"])})
    a3 = b"<html>Gateway timeout</html>"  # made-up error page instead of an archive
    a4 = fx.zip_bytes({"ev05150.025": fx.member(["7", "8", "9"], cut=20)})
    rows = [
        fx.file_row(1, "/in/year=2015/day=0513/batch=000/ev.83", a1),
        fx.file_row(2, "/in/year=2015/day=0514/batch=000/ev.18", a2),
        fx.file_row(3, "/in/year=2015/day=0516/batch=000/ev.87", a3),
        fx.file_row(4, "/in/year=2015/day=0515/batch=000/ev.87", a4),
    ]
    arch = spark.createDataFrame(rows, fx.ARCHIVE_SCHEMA)
    treasuries = spark.createDataFrame([("022", 83), ("025", 87), ("097", 18)], "treasury string, district int")
    return arch, treasuries


def test_members_and_records(spark):
    arch, _ = archives(spark)
    members = zip_members(arch)
    assert sorted(r.member_name for r in members.collect()) == ["ev05130.022", "ev05131.999", "ev05132.025", "ev05140.097", "ev05150.025"]
    recs = {(r.member_name, r.record_no): r.amount for r in contribution_records(members).collect()}
    assert recs[("ev05130.022", 0)] == 100 and recs[("ev05130.022", 1)] == -40 and recs[("ev05130.022", 2)] is None
    assert ("ev05150.025", 2) not in recs and recs[("ev05150.025", 1)] == 8


def test_totals(spark):
    arch, treasuries = archives(spark)
    t = {r.report_date: r.amount for r in contribution_totals(arch, treasuries).collect()}
    assert t == {dt.date(2015, 5, 13): 60, dt.date(2015, 5, 14): 0, dt.date(2015, 5, 16): None, dt.date(2015, 5, 15): 15}
    c = {r.report_date: (r.records, r.amount) for r in contribution_total(arch, treasuries).collect()}
    assert c[dt.date(2015, 5, 13)] == (3, 60)


def test_validation(spark):
    arch, treasuries = archives(spark)
    found = {(r.archive_id, r.problem, r.member_name) for r in contribution_archive_validation(arch, treasuries).collect()}
    assert (3, "not_zip", "") in found
    assert (2, "zero_total", "") in found
    assert (1, "unknown_member", "ev05131.999") in found
    assert (1, "empty_member", "ev05132.025") in found
    assert (4, "truncated_member", "ev05150.025") in found


def archives_of(spark, *contents):
    rows = [fx.file_row(i, f"/in/year=2015/day=0513/batch=000/ev.{i}", bytes(c)) for i, c in enumerate(contents, 1)]
    return spark.createDataFrame(rows, fx.ARCHIVE_SCHEMA)


def test_damaged_member_leaves_the_others_counted(spark):
    broken = bytearray(fx.zip_bytes({"ev05130.022": fx.member(["100"]), "ev05131.022": fx.member(["7"])}))
    start = broken.index(b"ev05130.022") + len("ev05130.022")
    broken[start + 2 : start + 6] = b"\xff\xff\xff\xff"  # made-up damage inside the first member's data
    archives = archives_of(spark, broken)
    treasuries = spark.createDataFrame([("022", 83)], "treasury string, district int")
    assert [r.amount for r in contribution_totals(archives, treasuries).collect()] == [7]
    assert [r.member_name for r in zip_members(archives).collect()] == ["ev05131.022"]
    assert contribution_archive_validation(archives, treasuries).count() == 0


def test_running_out_of_memory_is_not_a_damaged_archive(monkeypatch):
    def read(self, info):
        raise MemoryError

    monkeypatch.setattr(zipfile.ZipFile, "read", read)
    with pytest.raises(MemoryError):
        list(_entries(fx.zip_bytes({"ev05130.022": fx.member(["100"])})))


def test_record_length_zero_with_billions_of_records(spark):
    # Made-up damage: every announced record would read the same field.
    member = fx.member(["3"], record_length=96, count=4_000_000_000)
    member = member[:10] + b"\0\0" + member[12:]
    archives = archives_of(spark, fx.zip_bytes({"ev05130.022": member}))
    treasuries = spark.createDataFrame([("022", 83)], "treasury string, district int")
    row = contribution_by_treasury(archives, treasuries).first()
    assert (row.records, row.amount) == (4_000_000_000, 12_000_000_000)
    assert contribution_archive_validation(archives, treasuries).count() == 0


def test_records_are_numbered_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("revledger.sources.archives.RECORD_BLOCK", 3)
    archives = archives_of(spark, fx.zip_bytes({"a": fx.member([str(k) for k in range(8)])}))
    got = contribution_records(zip_members(archives)).collect()
    assert sorted((r.record_no, r.amount) for r in got) == [(k, k) for k in range(8)]


def test_more_money_than_a_long_holds_stops_no_other_date(spark):
    # Made-up damage: four billion records that all read the amount 5,000,000,000.
    damaged = fx.member(["5000000000"], count=4_294_967_295)
    damaged = damaged[:10] + b"\0\0" + damaged[12:]
    rows = [
        fx.file_row(1, "/in/year=2015/day=0513/batch=000/ev.83", fx.zip_bytes({"ev05130.022": damaged})),
        fx.file_row(2, "/in/year=2015/day=0514/batch=000/ev.83", fx.zip_bytes({"ev05140.022": fx.member(["7", "-2"])})),
    ]
    archives = spark.createDataFrame(rows, fx.ARCHIVE_SCHEMA)
    treasuries = spark.createDataFrame([("022", 83)], "treasury string, district int")
    first, second = dt.date(2015, 5, 13), dt.date(2015, 5, 14)
    assert {r.report_date: r.amount for r in contribution_totals(archives, treasuries).collect()} == {first: None, second: 5}
    assert {r.report_date: r.amount for r in contribution_total(archives, treasuries).collect()} == {first: None, second: 5}
    by_treasury = {r.report_date: r.amount for r in contribution_by_treasury(archives, treasuries).collect()}
    assert by_treasury == {first: 4_294_967_295 * 5_000_000_000, second: 5}
    assert contribution_archive_validation(archives, treasuries).count() == 0
