"""Round trip: postings written as DBF statement files, read back through the landing source."""

import collections
import tempfile
from pathlib import Path

from revledger.plans import ingest
from revledger.sources.landing import file_catalog, read_landing
from tests import brute
from tests import fixtures as fx

DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def test_postings_survive_a_dbf_round_trip(spark, sf001):
    treasuries = {t["treasury"]: t for t in brute.table(sf001, "treasuries")}
    plain = {k for k, t in treasuries.items() if not t["consolidated"]}
    groups = collections.defaultdict(list)
    for p in brute.table(sf001, "ledger_postings"):
        ok = p["treasury"] in plain and p["amount"] is not None and p["budget"] in (0, 1)
        ok = ok and all(p[c] is not None for c in ("section", "chapter", "paragraph", "item"))
        if ok and len(p["section"]) == 1 and len(p["chapter"] + p["paragraph"] + p["item"]) == 8:
            groups[(p["report_date"], p["treasury"], p["budget"])].append(p)
    root = Path(tempfile.mkdtemp(prefix="landing-"))
    expected = collections.Counter()
    for (day, treasury, budget), rows in groups.items():
        name = f"FT{budget}10{DIGITS[day.month]}{DIGITS[day.day]}1.{treasury}"
        folder = root / f"year={day.year}" / f"day={day:%m%d}" / "batch=000"
        folder.mkdir(parents=True, exist_ok=True)
        recs = [fx.record(p["section"], p["chapter"] + p["paragraph"] + p["item"], str(p["amount"])) for p in rows]
        (folder / name).write_bytes(fx.dbf(recs))
        for p in rows:
            expected[(day, treasury, budget, p["section"], p["chapter"], p["paragraph"], p["item"], p["amount"])] += 1
    files = read_landing(spark, str(root))
    assert file_catalog(files).filter("report_date is null").count() == 0
    t = spark.createDataFrame(
        [(k, v["district"], v["consolidated"]) for k, v in treasuries.items()], "treasury string, district int, consolidated boolean"
    )
    got = collections.Counter(
        (r.report_date, r.treasury, r.budget, r.section, r.chapter, r.paragraph, r.item, r.amount)
        for r in ingest.statement_postings(files, t).collect()
    )
    assert got == expected and sum(got.values()) > 100
