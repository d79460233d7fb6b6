"""The report from raw statement files equals the report statement over brute-force-decoded postings."""

import tempfile
from pathlib import Path

import duckdb
import pandas as pd

from revledger.plans import publish
from revledger.sources.tables import read_table
from revledger.spec import ReportSpec
from tests import brute
from tests.oracle import rows_of

SQL = Path(__file__).resolve().parents[1] / "revledger" / "plans" / "revenue_report.sql"
SPEC = ("treasuries", "rule_book", "report_layout", "report_columns", "subtotal_groups", "subtotal_anchors", "row_styles")


def test_report_from_files_equals_statement(spark, sf01):
    got = publish.report_from_files(
        spark,
        read_table(spark, sf01, "statement_files"),
        None,
        ReportSpec.load(spark, sf01),
        tempfile.mkdtemp(prefix="from-files-"),
        as_of="2020-01-01",
    ).collect()
    rows = [
        {"report_date": r[2], "treasury": r[3], "budget": r[5], "section": r[6], "chapter": r[7],
         "paragraph": r[8], "item": r[9], "amount": r[10]}
        for r in brute.postings(sf01)
    ]
    # Dates of selected, validly dated files (any treasury) get a report even without records:
    # a made-up row of an unconfigured treasury carries each such date and adds nothing.
    tre = {t["treasury"]: t for t in brute.table(sf01, "treasuries")}
    for f in brute.table(sf01, "statement_files"):
        n = f["file_name"]
        if len(n) < 10 or n[8] != ".":
            continue
        t = tre.get(n[9:])
        cons = bool(t and t["consolidated"])
        if n[4] == "0" and ((n[2] == "0" or (n[2] == "1" and n[3] == "0")) if cons else n[3] == "1"):
            d = brute.name_date(n, f["path"])
            if d is not None:
                rows.append({"report_date": d, "treasury": "no such office", "budget": 0, "section": None, "chapter": "0000",
                             "paragraph": None, "item": None, "amount": None})
    con = duckdb.connect()
    ledger = pd.DataFrame(rows).astype({"amount": "Int64", "budget": "Int32"})
    con.register("ledger_postings", ledger)
    for name in SPEC:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf01}/{name}.parquet')")
    want = con.execute(SQL.read_text()).fetchall()
    assert rows_of(tuple(r) for r in got) == rows_of(want)
