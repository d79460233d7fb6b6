"""Reviews of single postings, statements and rules against plain Python."""

import collections
import datetime as dt
import itertools
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revledger import jobs
from revledger.operators.reversals import ACCOUNT, match_reversals
from revledger.operators.versions import amended_statements
from revledger.plans import clustering
from revledger.sources.tables import read_table
from revledger.streaming import jobs as sj
from revledger.streaming import silence
from tests import brute
from tests import fixtures as fx


def reversals_in_order(rows):
    """Each reversal takes the latest open posting of its account and amount from a stack."""
    once = {r["posting_id"]: r for r in rows if r["amount"]}
    open_postings, found = collections.defaultdict(list), []
    for r in sorted(once.values(), key=lambda r: (r["report_date"], r["posting_id"])):
        stack = open_postings[(*(r[c] for c in ACCOUNT), abs(r["amount"]))]
        if r["amount"] > 0:
            stack.append(r)
        else:
            c = stack.pop() if stack else None
            found.append((r["posting_id"], r["report_date"], r["treasury"], r["amount"], c and c["posting_id"], c and (r["report_date"] - c["report_date"]).days))
    return sorted(found, key=str)


def test_reversals_of_a_folder(spark, odd, sf01):
    for folder in (odd, sf01):
        want = reversals_in_order(brute.table(folder, "clearing_postings"))
        assert sorted(map(tuple, jobs.reversal_matching(spark, folder).collect()), key=str) == want and want


def test_reversals_of_one_busy_account(spark):
    dice = random.Random(3)
    schema = "posting_id long, report_date date, treasury string, budget int, section string, chapter string, paragraph string, item string, amount long"
    day = lambda: dt.date(2015, 1, 1) + dt.timedelta(days=dice.randrange(9))
    rows = [(i, day(), "017", 1, dice.choice(["1", None]), "1", "1", None, dice.choice([-5, 5, 5, -7, 7, 0, None])) for i in range(600)]
    rows += [(700, day(), "017", 1, None, "1", "1", None, -(1 << 63))]
    names = [c.split()[0] for c in schema.split(", ")]
    want = reversals_in_order([dict(zip(names, r, strict=True)) for r in rows])
    assert sorted(map(tuple, match_reversals(spark.createDataFrame(rows + rows[:50], schema)).collect()), key=str) == want


def amended(rows):
    """Every two files compared as counters of their records."""
    sent = [(r["modified"], r["file_id"], collections.Counter(brute.records(r["content"]))) for r in rows]
    sent = sorted((x for x in sent if x[2]), key=lambda x: x[:2])
    total = lambda records: sum(n * (brute.signed(r[24:41].decode("latin-1")) or 0) for r, n in records.items())
    found = []
    for i, (_, file_id, records) in enumerate(sent):
        for _, before_id, before in reversed(sent[:i]):
            shared = (records & before).total()
            if 2 * shared >= records.total() + before.total() - shared:
                if records != before:
                    found.append((file_id, before_id, shared, before.total() - shared, records.total() - shared, total(records) - total(before)))
                break
    return sorted(found)


def test_amended_statements_of_a_folder(spark, odd, sf01):
    for folder in (odd, sf01):
        want = amended(brute.table(folder, "statement_archive"))
        assert sorted(map(tuple, jobs.amended_statement_detection(spark, folder).collect())) == want and want


def test_amended_statements_with_repeated_records(spark):
    dice = random.Random(5)
    records = [fx.record("1", f"110{i}0100", str(100 * i)) for i in range(7)]
    rows = [fx.file_row(i, f"/in/year=2015/day=0513/FT0105D{i}.022", fx.dbf(dice.choices(records[: dice.randint(1, 7)], k=dice.randint(0, 6)))) for i in range(60)]
    names = [c.split()[0] for c in fx.FILE_SCHEMA.split(", ")]
    want = amended([dict(zip(names, r, strict=True)) for r in rows])
    assert sorted(map(tuple, amended_statements(spark.createDataFrame(rows, fx.FILE_SCHEMA)).collect())) == want and want


def test_row_differences_of_ledger_and_files(spark, odd):
    fields = ["report_date", "treasury", "budget", "section", "chapter", "paragraph", "item", "amount"]
    blank = lambda name, value: None if name in ("section", "item") and not (value or "").strip(" ") else value
    names = {r["file_id"]: r["file_name"] for r in brute.table(odd, "statement_files")}
    told = lambda source, r: (source, *(blank(f, r[f]) for f in fields))
    ledger = collections.Counter(told(r["source_file"], r) for r in brute.table(odd, "ledger_postings"))
    files = collections.Counter(told(names[r.file_id], r) for r in jobs.statement_ingest(spark, odd).collect())
    want = sorted(((*k, ledger[k], files[k]) for k in ledger.keys() | files.keys() if ledger[k] != files[k]), key=str)
    assert sorted(map(tuple, jobs.ledger_row_differences(spark, odd).collect()), key=str) == want
    assert any(files[k] for k in files)


def test_classification_rollup_against_python(spark, odd):
    districts = {r["treasury"]: r["district"] for r in brute.table(odd, "treasuries")}
    want = collections.defaultdict(lambda: [0, 0])
    for r in brute.table(odd, "ledger_postings"):
        codes = [r[c] for c in ("budget", "chapter", "paragraph", "item")]
        for level in range(5):
            cell = want[r["report_date"].replace(day=1), districts.get(r["treasury"]), level, *codes[:level], *[None] * (4 - level)]
            cell[0] += 1
            cell[1] += r["amount"] or 0
    found = {tuple(r)[:7]: list(r)[7:] for r in jobs.classification_rollup(spark, odd).collect()}
    assert found == want


def test_contained_terms_catch_no_posting_of_their_own(spark, odd):
    terms = [r for r in jobs.rule_terms_flatten(spark, odd).collect() if r.valid]
    rest = ("section", "paragraph", "item", "district")
    want = [
        (a.rule_no, a.term_no, a.line_code, b.rule_no, b.term_no, b.line_code, a.line_code == b.line_code)
        for a, b in itertools.permutations(terms, 2)
        if (a.budget, a.chapter) == (b.budget, b.chapter) and all(b[f] in (None, a[f]) for f in rest)
    ]
    assert sorted(map(tuple, jobs.rule_term_containment(spark, odd).collect())) == sorted(want) and want


@pytest.mark.parametrize("hot", [False, True])
def test_clustered_store_keeps_rows_and_prunes(spark, odd, tmp_path, hot):
    postings = read_table(spark, odd, "ledger_postings")
    if hot:  # a third of all rows from one treasury, day and chapter
        alike = F.col("posting_id") % 3 == 0
        for name, value in (("treasury", "017"), ("report_date", "2015-05-13"), ("chapter", "1101")):
            postings = postings.withColumn(name, F.when(alike, F.lit(value).cast(postings.schema[name].dataType)).otherwise(F.col(name)))
    clustering.write_clustered(postings, str(tmp_path / "store"))
    stored = spark.read.schema(postings.schema).parquet(str(tmp_path / "store"))
    count = lambda df: collections.Counter(map(tuple, df.collect()))
    assert count(stored) == count(postings)
    tables = [pq.read_table(f).to_pydict() for f in (tmp_path / "store").glob("*.parquet")]
    tables = [t for t in tables if t["treasury"]]
    rows = [len(t["treasury"]) for t in tables]
    assert len(tables) >= 64 and max(rows) <= 4 * sum(rows) / len(rows)
    for column in clustering.LOOKUPS:
        spans = [(min(t[column]), max(t[column])) for t in tables]
        values = {v for t in tables for v in t[column]}
        skipped = sum(not low <= v <= high for v in values for low, high in spans)
        assert skipped >= 0.5 * len(values) * len(spans), column


def silences(rows, treasuries, days):
    """Gaps between the sorted deliveries of each treasury, and after the last one."""
    reach, latest = dt.timedelta(days=days), max(r["modified"] for r in rows)
    sent = collections.defaultdict(set)
    for r in rows:
        if len(r["file_name"]) >= 10 and r["file_name"][8] == ".":
            sent[r["file_name"][9:]].add(r["modified"])
    found = []
    for t in treasuries & sent.keys():
        times = sorted(sent[t])
        found += [(t, a, b) for a, b in itertools.pairwise(times) if b - a > reach]
        found += [(t, times[-1], None)] if latest - times[-1] > reach else []
    return sorted(found, key=str)


def test_silences_over_batches_in_any_order(spark, odd, tmp_path):
    files = brute.table(odd, "statement_files")
    treasuries = read_table(spark, odd, "treasuries")
    known = {r.treasury for r in treasuries.collect()}
    landed = read_table(spark, odd, "statement_files").select("file_id", "path", "file_name", "modified")
    root, days = str(tmp_path / "out"), 9
    seen = []
    for part in range(4):
        landed.filter(F.pmod(F.hash("file_id"), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = sj.file_stream(spark, str(tmp_path / "in"), max_files_per_trigger=1)
        sj.run(silence.start_silence_alerts(stream, root, str(tmp_path / "progress"), days))
        seen.append(sorted(map(tuple, silence.current_silences(spark, root, treasuries, days).collect()), key=str))
    assert seen[-1] == silences(files, known, days) and seen[0] != seen[-1]
    # Nothing new: the same alerts.
    sj.run(silence.start_silence_alerts(sj.file_stream(spark, str(tmp_path / "in")), root, str(tmp_path / "progress"), days))
    assert sorted(map(tuple, silence.current_silences(spark, root, treasuries, days).collect()), key=str) == seen[-1]
    assert sorted(map(tuple, jobs.silent_treasury_alerts(spark, odd).collect()), key=str) == silences(files, known, 14)
