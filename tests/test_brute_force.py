"""Binary scans and archive totals against plain Python over the same tables."""

import pytest

from revledger import jobs
from tests import brute


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_headers_and_records(spark, request, folder):
    path = request.getfixturevalue(folder)
    files = brute.table(path, "statement_files")
    want = {f["file_id"]: brute.header(f["content"]) for f in files if brute.header(f["content"])}
    got = {r.file_id: (r.record_count, r.header_length, r.record_length) for r in jobs.dbf_header_scan(spark, path).collect()}
    assert got == want
    want_recs = {(f["file_id"], k): r for f in files for k, r in enumerate(brute.records(f["content"]))}
    got_recs = {(r.file_id, r.record_no): bytes(r.record) for r in jobs.dbf_statement_scan(spark, path).collect()}
    assert got_recs == want_recs


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_ingest(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = sorted(tuple(r) for r in jobs.statement_ingest(spark, path).collect())
    assert got == sorted(brute.postings(path))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_contributions(spark, request, folder):
    path = request.getfixturevalue(folder)
    recs, readable = brute.archive_records(path)
    got = {(r.archive_id, r.member_name, r.record_no): r.amount for r in jobs.contribution_record_scan(spark, path).collect()}
    assert got == {(a, m, k): v for a, _, m, k, v in recs}
    known = {t["treasury"] for t in brute.table(path, "treasuries")}
    totals = {}
    for aid, (date, ok) in readable.items():
        cur = totals.get(date)
        if ok:
            totals[date] = cur or 0
        elif date not in totals:
            totals[date] = None
    for aid, date, member, k, amount in recs:
        if member[-3:] in known and amount is not None:
            totals[date] = (totals.get(date) or 0) + amount
    got_totals = {r.report_date: r.amount for r in jobs.contribution_totals(spark, path).collect()}
    assert got_totals == totals


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_fields_and_quarantine(spark, request, folder):
    path = request.getfixturevalue(folder)
    files = brute.table(path, "statement_files")
    want = {(f["file_id"],) + fld for f in files for fld in brute.fields(f["content"])}
    got = {(r.file_id, r.field_no, r.name, r.type, r.width) for r in jobs.dbf_field_catalog(spark, path).collect()}
    assert got == want
    q = {(r.file_id, r.record_no, r.file_name, r.reason) for r in jobs.statement_record_quarantine(spark, path).collect()}
    assert q == brute.quarantine(path)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_statement_audits(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = brute.postings(path)
    taken = brute.taken(path)
    names = {f["file_id"]: f["file_name"] for f, _, _ in taken}
    deleted = {}
    for r in rows:
        if r[11]:
            n, a = deleted.get(r[0], (0, 0))
            deleted[r[0]] = (n + 1, a + r[10])
    got = {r.file_id: (r.deleted_records, r.deleted_amount) for r in jobs.deleted_record_audit(spark, path).collect()}
    assert got == {k: (v[0], v[1]) for k, v in deleted.items()}
    assert all(names[k] for k in got)

    per_file = {}
    for r in rows:
        per_file[r[0]] = per_file.get(r[0], 0) + 1
    scopes = {}
    for f, date, t in taken:
        if t["consolidated"] and f["file_name"][2] == "0":
            e = scopes.setdefault((date, t["treasury"]), [set(), 0, 0])
            e[0].add(f["file_name"][3])
            e[1] += 1
            e[2] += per_file.get(f["file_id"], 0)
    want = {k: (v[1], v[2]) for k, v in scopes.items() if {"0", "1"} <= v[0]}
    got = {(r.report_date, r.treasury): (r.files, r.records) for r in jobs.consolidated_scope_overlap(spark, path).collect()}
    assert got == want

    treasuries = brute.table(path, "treasuries")
    have = {(date, t["treasury"], int(f["file_name"][2])) for f, date, t in taken if f["file_name"][2].isdigit()}
    dates = {date for _, date, _ in taken}
    want = {(d, t["treasury"], b) for d in dates for t in treasuries for b in (0, 1) if (d, t["treasury"], b) not in have}
    got = {(r.report_date, r.treasury, r.budget) for r in jobs.missing_statements(spark, path).collect()}
    assert got == want

    rec = {r.file_id: (r.ingested_records, r.ingested_amount) for r in jobs.statement_file_reconciliation(spark, path).collect()}
    sums = {}
    for r in rows:
        n, a = sums.get(r[0], (0, 0))
        sums[r[0]] = (n + 1, a + r[10])
    assert rec == {f["file_id"]: sums.get(f["file_id"], (0, 0)) for f, _, _ in taken}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_contribution_breakdowns(spark, request, folder):
    path = request.getfixturevalue(folder)
    recs, readable = brute.archive_records(path)
    known = {t["treasury"]: t["district"] for t in brute.table(path, "treasuries")}
    by_t, by_d, members = {}, {}, set()
    for aid, date, member, k, amount in recs:
        code = member[-3:]
        if code not in known:
            continue
        members.add((aid, member, code))
        n, a = by_t.get((date, code), (0, 0))
        by_t[(date, code)] = (n + 1, a + (amount or 0))
        n, a = by_d.get(date, (0, 0))
        by_d[date] = (n + 1, a + (amount or 0))
    got = {(r.report_date, r.treasury): (r.records, r.amount) for r in jobs.contribution_by_treasury(spark, path).collect()}
    assert got == by_t
    got = {r.report_date: (r.records, r.amount) for r in jobs.contribution_total(spark, path).collect()}
    assert {d: v for d, v in got.items() if v[0] > 0} == by_d
    assert all(v == (0, None) for d, v in got.items() if v[0] == 0)
    got = {(r.archive_id, r.member_name, r.treasury) for r in jobs.archive_member_filter(spark, path).collect()}
    assert {m for m in members} <= got


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_archive_members_and_validation(spark, request, folder):
    import io
    import struct
    import zipfile

    path = request.getfixturevalue(folder)
    known = {t["treasury"] for t in brute.table(path, "treasuries")}
    members, findings = {}, set()
    for a in brute.table(path, "contribution_archives"):
        aid = a["archive_id"]
        try:
            z = zipfile.ZipFile(io.BytesIO(a["content"]))
            items = [(i.filename, z.read(i)) for i in z.infolist() if not i.is_dir()]
        except Exception:
            findings.add((aid, "not_zip", ""))
            continue
        kept_total, kept_any = 0, False
        for name, data in items:
            members[(aid, name)] = data
            n = struct.unpack_from("<I", data, 4)[0] if len(data) >= 12 else 0
            rl = struct.unpack_from("<H", data, 10)[0] if len(data) >= 12 else 0
            if name[-3:] not in known:
                findings.add((aid, "unknown_member", name))
            else:
                kept_any = True
                for k in range(n):
                    off = 226 + k * rl + 63
                    if off + 16 > len(data):
                        break
                    kept_total += brute.signed(data[off : off + 16].decode("latin-1")) or 0
            if n == 0:
                findings.add((aid, "empty_member", name))
            if n > 0 and 226 + 63 + 16 + (n - 1) * rl > len(data):
                findings.add((aid, "truncated_member", name))
        if not kept_any:
            findings.add((aid, "no_known_member", ""))
        elif kept_total == 0:
            findings.add((aid, "zero_total", ""))
    got = {(r.archive_id, r.member_name): bytes(r.data) for r in jobs.zip_member_scan(spark, path).collect()}
    assert got == members
    got = {(r.archive_id, r.problem, r.member_name) for r in jobs.contribution_archive_validation(spark, path).collect()}
    assert got == findings


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_ledger_statement_reconciliation(spark, request, folder):
    path = request.getfixturevalue(folder)
    sides = {}
    for p in brute.table(path, "ledger_postings"):
        e = sides.setdefault((p["report_date"], p["treasury"], p["budget"]), [0, 0, 0, 0])
        e[0] += 1
        e[1] += p["amount"] or 0
    for r in brute.postings(path):
        e = sides.setdefault((r[2], r[3], r[5]), [0, 0, 0, 0])
        e[2] += 1
        e[3] += r[10]
    want = {k: (a, b, c, d, c - a, d - b) for k, (a, b, c, d) in sides.items()}
    got = {
        (r.report_date, r.treasury, r.budget): (r.ledger_rows, r.ledger_amount, r.statement_rows, r.statement_amount, r.row_gap, r.amount_gap)
        for r in jobs.ledger_statement_reconciliation(spark, path).collect()
    }
    assert got == want
