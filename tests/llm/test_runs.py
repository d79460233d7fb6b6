"""Runs against trying every period at every place."""

import hashlib
import random

import pytest

from revledger.llm import runs


def brute(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)]
        i = 0
        while i < len(same):
            start = i
            while i < len(same) and same[i]:
                i += 1
            length = i - start + period
            shorter = any(all(words[j] == words[j + q] for j in range(start, start + length - q)) for q in range(1, period))
            if length >= max(least, 2 * period) and not shorter:
                found.append((start, length, period))
            i += 1
    return sorted(found)


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_against_every_period(least):
    dice = random.Random(least)
    for _ in range(600):
        letters = b"abcde"[: dice.randint(1, 5)]
        words = [bytes([x]) for x in dice.choices(letters, k=dice.randint(0, 30)) + dice.choices(letters, k=dice.randint(1, 7)) * dice.randint(1, 5)]
        want = brute(words, least)
        assert runs.runs_of(words, least) == want
        # Reading only the stretches that repeat loses nothing.
        parts = runs.repeated_stretches(words, least)
        assert sorted((a + s, n, p) for a, b in parts for s, n, p in runs.runs_of(words[a:b], least)) == want


def test_long_texts_take_time_in_proportion():
    # One word over and over has as many ending strings as words at every step.
    assert runs.runs_of(["x"] * 200_000, 12) == [(0, 200_000, 1)]
    assert runs.runs_of(list(range(1000)) * 100, 12) == [(0, 100_000, 1000)]


def test_runs_of_odd_documents(spark, odd_docs):
    # Made-up texts: one with two runs that overlap, one with a run of exactly two periods.
    extra = [(20, "so " * 20 + "and on and on and on and on and on and on"), (21, "A b c d e f " * 2), (22, "a b c d e f A b c d e f"), (None, "x\t\n" * 12)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(extra, "doc_id long, text string")).selectExpr("*", "1 as runs")
    found = runs.find_runs(docs)
    rows = docs.collect()
    got = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect())
    want = []
    for r in rows:
        words = (r.text or "").encode().split()
        own = brute(words, 12) if len(words) < 1000 else []
        gone = {i for start, length, period in own for i in range(start + period, start + length)}
        want.append((r.doc_id or 0, own, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    # The very long text repeats 997 words.
    long = [i for i, (d, *_) in enumerate(want) if d in (6, 7)]
    period = [f"word{i}" for i in range(997)]
    for i in long:
        want[i] = (want[i][0], [(0, 60_000, 997)], " ".join(period + ["end"] * (want[i][0] == 7)))
    assert got == sorted(want)
    digests = {r.doc_id: r for r in runs.run_digests(found).collect()}
    assert (digests[20].n_runs, digests[20].start, digests[20].length, digests[20].period, digests[20].exponent_milli) == (2, 0, 20, 1, 20_000)
    assert digests[21].collapsed_sha256 == hashlib.sha256(b"A b c d e f").hexdigest()
    assert digests[22].start is None and digests[22].n_runs == 0
    assert runs.find_runs(docs.where("false")).count() == 0
