"""Languages, scores, token counts, licences and packing."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from revledger.llm import language, language_model, licenses, packing, token_counts, words
from revledger.llm.tables import read


def test_languages_on_held_out_documents(spark, sf01, odd_docs):
    docs = read(spark, sf01, "documents")
    model = language.learn(docs.where(language.fold(4) != 2))
    held_out = docs.where(language.fold(4) == 2)
    found = language.identify(held_out, model).join(held_out, "doc_id").where("lang is not null")
    right, score = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score")).first()
    assert right > 0.97 and score >= 0
    odd = {r.doc_id: r for r in language.identify(odd_docs, model).collect()}
    assert {d for d, r in odd.items() if r.lang_pred == "und"} == {3, 4, 5, 8}
    assert language.identify(odd_docs.where("false"), model).count() == 0
    assert {r.lang_pred for r in language.identify(odd_docs, language.learn(odd_docs.where("false"))).collect()} == {"und"}


def test_filter_shows_every_language_of_an_ngram():
    grams = np.arange(2000, dtype=np.uint64)
    names = [f"l{i}" for i in range(11)]
    model = language.LanguageFilter.of(names, np.concatenate([grams, grams]), np.repeat([2, 9], 2000))
    counts = model.counts(grams, np.zeros(2000, np.int64), 1)[0]
    assert counts[2] == counts[9] == 2000 and counts.sum() == 4000


def check_scores(docs, training):
    rows = docs.select("doc_id", "text", training.alias("t")).collect()
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in rows}
    counts = collections.Counter(w for r in rows if r.t for w in tokens[r.doc_id])
    total, spread = sum(counts.values()), 0.5 * (len(counts) + 1)
    found = language_model.score(docs, training).collect()
    assert len(found) == len(rows)
    for r in found:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        base = sum(math.log10((counts[w] + 0.5) / (total + spread)) for w in words)
        assert r.base_score == pytest.approx(base, rel=1e-9, abs=1e-6) and r.score <= 0 and math.isfinite(r.score)
    return found


@pytest.mark.parametrize("common", [1_000_000, 50])
def test_scores_against_counting_by_hand(odd_docs, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)  # few common words: the others are joined
    check_scores(odd_docs, F.col("doc_id") % 3 != 0)
    check_scores(odd_docs, F.lit(False))


def test_model_beats_word_frequencies_on_held_out_documents(spark, sf01):
    docs = read(spark, sf01, "documents")
    held_out = {r.doc_id for r in docs.where(language.fold(5) == 1).select("doc_id").collect()}
    found = [r for r in check_scores(docs, language.fold(5) != 1) if r.doc_id in held_out]
    assert sum(r.score for r in found) > 0.95 * sum(r.base_score for r in found)


def test_class_probabilities_add_up():
    dice = np.random.default_rng(0)
    model = language_model.Model(np.zeros(0, np.uint64), *(dice.normal(size=s).astype(np.float32) for s in (32, (1 << 15, 32))))
    logs = model.logs(dice.integers(0, 1 << 15, (3, 50)))
    assert np.allclose(np.exp(logs).sum(axis=1), 1, atol=1e-5)


def test_token_counts_against_a_unigram_tokenizer(odd_docs, ranks):
    pieces = {p: s for p, s in token_counts.zipf_scores(ranks).items() if p.isascii()}
    scores = token_counts.zipf_scores(ranks)
    vocabulary = [("<unk>", 0.0), *((p.decode(), s) for p, s in pieces.items())]
    unigram = Tokenizer(models.Unigram(vocabulary, unk_id=0))
    for r in token_counts.count_tokens(odd_docs, scores).join(odd_docs.select("doc_id", "text").distinct(), "doc_id").collect():
        words = (r.text or "").encode().split()
        assert r.n_words == len(words)
        if all(w.isascii() for w in words) and len(words) < 100 and all(len(w) < 100 for w in words):
            parts = [t for w in words for t in unigram.encode(" " + w.decode()).tokens]
            assert r.log_prob == pytest.approx(sum(pieces[t.encode()] for t in parts)) and r.n_tokens == len(parts)


def test_shared_prefixes_against_single_words(ranks):
    vocabulary = token_counts.Vocabulary(token_counts.zipf_scores(ranks))
    dice = np.random.default_rng(5)
    words = sorted({bytes(dice.choice(list(b"abthe"), dice.integers(1, 9))) for _ in range(400)})
    together = token_counts.segment(words, vocabulary)
    for i, word in enumerate(words):
        alone = token_counts.segment([word], vocabulary)
        assert (alone[0][0], alone[1][0]) == (together[0][i], together[1][i])


def test_long_words_against_the_trie(ranks, monkeypatch):
    monkeypatch.setattr(token_counts, "PART", 700)
    vocabulary = token_counts.Vocabulary(token_counts.zipf_scores(ranks))
    dice = random.Random(5)
    words = sorted({bytes(dice.choices(b"abthe in\0", k=dice.randint(1, 40))) for _ in range(1000)})
    for a, b in zip(token_counts.segment(words, vocabulary), token_counts.segment_long(words, vocabulary), strict=True):
        assert np.array_equal(a, b)
    # A word of a million bytes beside ordinary ones.
    monkeypatch.undo()
    long = bytes(dice.choices(b"abcdefghijklmnop", k=1_000_000))
    counts, logs = token_counts.segment([*words[:9], long], vocabulary)
    assert counts[9] > 100_000 and np.isfinite(logs).all()
    assert np.array_equal(counts[:9], token_counts.segment(words[:9], vocabulary)[0])


@pytest.mark.parametrize("part", [1, 7, 500])
def test_words_split_in_parts_are_the_same(monkeypatch, part):
    dice = random.Random(part)
    data = words.FOLD[np.frombuffer(bytes(dice.choices(b"aB \n", [9, 9, 1, 1], k=5000)), np.uint8)]
    bounds = np.array([0, 0, 13, 13, 1400, 1401, 5000, 5000])
    whole = words.split(data, bounds, words.UNBROKEN)
    monkeypatch.setattr(words, "PART", part)
    again = words.split(data, bounds, words.UNBROKEN)
    assert all(np.array_equal(getattr(whole, name), getattr(again, name)) for name in ("hashes", "row", "start", "end"))


def test_license_phrases_and_notices(spark):
    # Made-up texts around licence wording.
    rows = [
        (1, "Released under the MIT License. And UNDER-the mit license, again"),
        (2, "Apache License, Version 2.0\ncc by nc"),
        (3, "this work is licensed under the GNU General Public License, version 3."),
        (4, "under the mit\x00 permission"),
        (5, None),
        (6, " ".join(["filler"] * 500 + ["This work is licensed under the GNU General Public License version 3"] + ["filler"] * 500)),
        (7, "the general public is under the impression that this work is done"),
    ]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(found[d].n_base, found[d].first_word, found[d].last_word) for d in range(1, 6)] == [(2, 1, 6), (2, 0, 5), (0, None, None), (0, None, None), (0, None, None)]
    assert [found[d].base_labels for d in (1, 2, 3)] == ["mit", "apache-2,cc-by-nc", ""]
    assert [found[d].labels for d in (3, 4, 5, 6, 7)] == ["gpl-3", "", "", "gpl-3", ""]
    assert found[2].n_words == 8 and found[5].n_words == 0 and found[7].score == 0


def test_wrapped_notices_at_any_place(spark):
    # Made-up files with the usual headers, wrapped as in source code.
    gpl = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
    bsd = " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions\n"
    rows = [(i, "filler " * i + (gpl, bsd)[i % 2] + "filler " * 70) for i in range(140)]
    # Two halves of a notice in different texts, or too far apart, are none.
    rows += [(200, gpl[:70]), (201, gpl[70:]), (202, gpl[:70] + "filler " * 64 + gpl[70:])]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert [found[i].labels for i in range(140)] == ["gpl", "bsd"] * 70
    assert all(found[i].score == 1 for i in range(140))
    assert [found[i].labels for i in (200, 201, 202)] == ["", "", ""]


def shares(text, template, threshold):
    """The largest share of the template's words in any block, or None below the threshold."""
    found, wanted = re.findall(r"[a-z0-9]+", text.lower()), re.findall(r"[a-z0-9]+", template.lower())
    size = max(licenses.BLOCK, len(wanted) * 5 // 4)
    most = max((len(set(wanted) & set(found[i : i + size])) for i in range(len(found))), default=0)
    return most / len(set(wanted)) if most >= math.ceil(threshold * len(set(wanted))) else None


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_licences_against_looking_at_every_block(spark, threshold):
    # Made-up texts of damaged templates: words left out, put in, repeated or in another order.
    dice, rows = random.Random(3), [(0, None), (1, ""), (2, "permission")]
    templates = licenses.NOTICES + licenses.TERMS
    for i in range(3, 300):
        parts = []
        for _, text in dice.choices(templates, k=dice.randint(1, 3)):
            words, keep = text.split(), dice.choice([1, 0.9, 0.8, 0.7, 0.5])
            words = [w for w in words if dice.random() < keep]
            if dice.random() < 0.3:
                dice.shuffle(words)
            for _ in range(dice.choice([0, 0, 5, 40])):
                words.insert(dice.randint(0, len(words)), dice.choice(["filler", "the", "software", "of"]))
            parts += [*words, *["filler"] * dice.choice([0, 10, 200])]
        rows.append((i, " ".join(parts)))
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id as n_words", "text as labels", "1 as score")
    labelled = 0
    for r in licenses.scan_licenses(table, threshold).collect():
        want = {}
        for label, template in templates:
            share = shares(rows[r.doc_id][1] or "", template, threshold)
            if share:
                want[label] = max(share, want.get(label, 0))
        named = set(r.base_labels.split(",")) - {""}
        assert set(r.labels.split(",")) - {""} == named | set(want)
        assert r.score == pytest.approx(1 if named else max(want.values(), default=0))
        labelled += len(want)
    assert labelled > 200
    assert licenses.scan_licenses(table.where("false")).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def pieces_of(docs, ranks, special, length):
    return sorted(packing.pack(docs, ranks, special, length).collect(), key=lambda r: (r.sequence_id, r.offset))


@pytest.mark.parametrize("length", [1024, 16])
def test_packed_ids_round_trip(odd_docs, ranks, special, tokenizer, monkeypatch, length):
    monkeypatch.setattr(packing, "RUN", 5000)
    found = pieces_of(odd_docs, ranks, special, length)
    whole, sequences = collections.defaultdict(dict), collections.defaultdict(int)
    for r in found:
        assert r.offset == sequences[r.sequence_id]
        sequences[r.sequence_id] += len(r.ids) // 4
        whole[r.doc_id].setdefault(r.start, []).append(bytes(r.ids))
    assert max(sequences.values()) <= length
    for r in odd_docs.where("doc_id <> 2").select("doc_id", "text").collect():
        ids = b"".join(x for _, (x,) in sorted(whole[r.doc_id].items()))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
    assert all(zlib.crc32(r.ids) and r.doc_tokens >= r.start + len(r.ids) // 4 for r in found)
    assert pieces_of(odd_docs.where("false"), ranks, special, length) == []


def test_cuts_cost_no_more_than_any_others():
    dice = np.random.default_rng(2)
    for _ in range(40):
        at = np.unique(np.append(0, np.cumsum(dice.integers(1, 6, 12)))).tolist()
        cost = [0, *dice.integers(0, 5, len(at) - 1).tolist()]
        price = lambda cuts: sum(10 - (b - a) + cost[at.index(b)] for a, b in zip(cuts, cuts[1:]))
        least = {0: 0}
        for j in range(1, len(at)):
            least[j] = min(least[i] + 10 - (at[j] - at[i]) + cost[j] for i in range(j) if at[j] - at[i] <= 10)
        assert price(packing.best_cuts(at, cost, 10, last=True)) == least[len(at) - 1]


def test_ids_equal_the_tokenizers_own(ranks, special, tokenizer):
    encoder, dice = packing.Encoder(ranks, special), random.Random(8)
    texts = ["a  b \n c\x1c d  e\x85f", "  x", " ", "", "\n", "it's  not\t 12 34!?", "é è  à", "end. \n\nNext"]
    # Made-up texts of characters that tokenizers split in different ways.
    parts = ["a", "B", " ", "  ", "\n", "\t", "\u3000", "\x85", "\x1f", "\u200b", "é", "1", "²", "'s", "!", "🙂", "\u0301", "中", "\r\n", "\xa0", *special]
    texts += ["".join(dice.choices(parts, k=dice.randint(1, 12))) for _ in range(5_000)]
    check_ids(encoder, tokenizer, texts)


def check_ids(encoder, tokenizer, texts):
    for text in texts:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.document(text), "<u4").tolist() == [*want, 0]


def test_long_runs_of_blanks(ranks, special, tokenizer, monkeypatch):
    encoder, dice = packing.Encoder(ranks, special), random.Random(9)
    check_ids(encoder, tokenizer, [f"a{blank * 2_000_000}b" for blank in (" ", "\n", "\t")])
    # Made-up texts in which runs of three blanks already count as long.
    monkeypatch.setattr(packing, "LONG_BLANKS", 3)
    parts = ["a", " ", "   ", "\n\n", "\t", "\u3000", "\x85", "\x1f", "1", "!", *special]
    check_ids(encoder, tokenizer, ["".join(dice.choices(parts, k=dice.randint(1, 12))) for _ in range(3_000)])
