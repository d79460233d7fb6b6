"""Suffix arrays and the removal of repeated text against comparing everything."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from revledger.llm import repeated_text, suffixes
from revledger.llm.jobs import documents_without_repeats
from revledger.llm.tables import read


def test_suffix_arrays_against_sorting():
    dice = np.random.default_rng(1)
    for k in range(400):
        text = dice.integers(0, dice.choice([1, 2, 3, 256]), dice.integers(1, 50)).astype(np.uint8)
        text = np.tile(text, 1 + k % 3)
        data = text.tobytes()
        want = sorted(range(len(data)), key=lambda i: data[i:])
        found = suffixes.suffix_array(text, 1000)
        assert found.tolist() == want
        shared = suffixes.prefixes_shared(text, found, 1000, np.array([0]))
        for a, b in zip(want, want[1:]):
            n = next((i for i, (x, y) in enumerate(zip(data[a:], data[b:])) if x != y), len(data) - max(a, b))
            assert shared[b] == n


def without_repeats(texts, length):
    """Bytes, removed stretches and what is left of each text, from all its strings."""
    strings = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - length + 1):
            if strings[t[i : i + length]] > 1:
                gone[i + 1 : i + 1 + length] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
        left = bytes(x for x, g in zip(t, gone[1:], strict=False) if not g)
        yield len(t), [(int(a), int(b - a)) for a, b in edges], left


def check(docs, length):
    rows = docs.select("doc_id", "text").collect()
    want = without_repeats([(r.text or "").encode() for r in rows], length)
    found = repeated_text.remove_repeated_text(docs, length).collect()
    got = sorted((str(r.doc_id), r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in found)
    assert got == sorted((str(r.doc_id), *w) for r, w in zip(rows, want, strict=True))
    return got


@pytest.mark.parametrize("crowd", [4_096, 2])
def test_repeated_text_of_made_up_documents(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    monkeypatch.setattr(repeated_text, "SHARD", 20_000)
    dice = random.Random(crowd)
    made = lambda n, letters="abcdefg é": "".join(dice.choices(letters, k=n))
    passage, other = made(400), made(130)
    texts = [made(dice.randint(0, 300)) + passage[dice.randint(0, 150) :] + made(50) for _ in range(12)]
    texts += [made(100) + other + made(100) for _ in range(5)]
    # Repeats inside one text: one letter, a short period, and barely two equal strings.
    texts += ["x" * 5_000, "ab cd " * 90, made(37) * 3, "q" * 101, "r" * 100, made(100) * 2, None, "", None, passage, passage]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(3, texts[3])], "doc_id long, text string").selectExpr("*", "doc_id as row", "1 as key")
    found = check(docs.repartition(3), 100)
    assert sum(len(r[2]) for r in found) > 20


def test_texts_longer_than_what_is_read_together(spark, monkeypatch):
    monkeypatch.setattr("revledger.llm.words.SLICE", 1_000)
    monkeypatch.setattr(repeated_text, "SLICE", 1_000)
    dice = random.Random(7)
    long = "".join(dice.choices("abcdefg ", k=7_000))
    check(spark.createDataFrame([(1, long), (2, "new" + long[900:1_300]), (3, long[2_950:3_055]), (4, "so " + long[4_000:])], "doc_id long, text string"), 100)


def test_odd_documents(spark, odd_docs):
    short = odd_docs.where("length(text) < 100000 or text is null")
    check(short, 100)
    assert repeated_text.remove_repeated_text(odd_docs.where("false")).count() == 0
    with pytest.raises(ValueError, match="bytes or more"):
        repeated_text.remove_repeated_text(odd_docs, 20)


def test_repeats_of_a_folder(spark, sf01):
    rows = read(spark, sf01, "documents").collect()
    want = without_repeats([(r.text or "").encode() for r in rows], 200)
    want = [(r.doc_id, n, sum(b for _, b in s), len(s), hashlib.sha256(left).hexdigest()) for r, (n, s, left) in zip(rows, want, strict=True)]
    assert sorted(map(tuple, documents_without_repeats(spark, sf01).collect())) == sorted(want)
