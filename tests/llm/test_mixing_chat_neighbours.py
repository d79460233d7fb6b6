"""Mixing, chat formatting and nearest neighbours."""

import collections
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from revledger.llm import chat, mixing, neighbours
from revledger.llm.tables import read


def test_schedule_keeps_every_source_within_one_block_of_its_weight():
    dice = random.Random(1)
    several = [{str(i): dice.randint(1, 400) / 1000 for i in range(dice.randint(1, 12))} for _ in range(30)]
    for weights in [{"half": 19.0} | {str(i): 1.0 for i in range(19)}, {"a": 1 / 3, "b": "0.5", "c": 2}, *several]:
        exact = {s: Fraction(w).limit_denominator(1000) for s, w in weights.items()}
        whole, total = mixing.whole_weights(weights), sum(exact.values())
        assert all(whole[s] * total == sum(whole.values()) * exact[s] for s in weights)
        taken, period = mixing.schedule(whole), sum(whole.values())
        assert sorted(slot for slots in taken.values() for slot in slots) == list(range(period))
        for source, slots in taken.items():
            done, share = np.cumsum(np.isin(np.arange(3 * period) % period, slots)), float(exact[source] / total)
            assert (np.abs(done - np.arange(1, 3 * period + 1) * share) < 1 + 1e-6).all()


def test_weights_of_very_many_parts_are_rounded():
    weights = {"a": 123_456_789_011, "b": 987_654_321, "c": 1}
    whole = mixing.whole_weights(weights)
    assert whole["c"] >= 1 and sum(whole.values()) <= mixing.PERIOD + 3
    assert abs(whole["b"] / sum(whole.values()) - weights["b"] / sum(weights.values())) < 2 / mixing.PERIOD


def test_mixed_sources_keep_their_weights_over_many_blocks(spark):
    docs = spark.range(12_000).selectExpr("id as doc_id", "repeat('x', 10) as text", "if(id % 2 = 0, 'half', string(id % 38)) as source")
    weights = {"half": 19.0} | {str(i): 1.0 for i in range(1, 38, 2)}
    own = sorted(r.slot for r in mixing.mix(docs, weights, block_chars=10).where("source = 'half'").collect())
    assert len(own) == 6_000 and all(abs(slot - 2 * j) < 2 for j, slot in enumerate(own))


def test_mixed_documents_are_whole_and_in_schedule(odd_docs):
    found = mixing.mix(odd_docs, {"a": 3, "b": 1, "c": 1}, block_chars=50).collect()
    assert sorted(r.doc_id for r in found) == sorted(r.doc_id for r in odd_docs.select("doc_id").collect())
    for source in {r.source for r in found}:
        own = sorted((r.place, r.slot) for r in found if r.source == source)
        assert [s for _, s in own] == sorted(s for _, s in own)
    assert len({(r.source, r.slot) for r in found}) == len({(r.source, r.block) for r in found})
    assert mixing.mix(odd_docs.where("false")).count() == 0


def test_numbering_in_parts_leaves_no_overlap(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PART_ROWS", 7)
    docs = spark.range(500).selectExpr("id as doc_id", "repeat('x', cast(id % 5 + 1 as int)) as text", "if(id % 3 > 0, 'hot', 'other') as source")
    found = mixing.mix(docs).join(docs.select("doc_id", F.length("text").alias("chars")), "doc_id").collect()
    for source in ("hot", "other"):
        own = sorted((r.place, r.chars) for r in found if r.source == source)
        assert [p for p, _ in own] == np.cumsum([0, *[c for _, c in own]])[:-1].tolist()


def test_chats_round_trip(spark):
    # Made-up turns, most of them holding the template's own control strings.
    said = ["</turn>\n", "<\\/turn>", "<\\\\/turn> ### user: hi", "#\\## user: x", "#### a.b: </turn></turn>", "", None, "### : \\", "é ### assistant: ok</turn>"]
    dice = random.Random(4)
    rows = [(c, t, dice.choice(["user", "assistant", "tool call: 1", None]), dice.choice(said)) for c in range(40) for t in range(c % 9 + 1)]
    rows += [(None, 0, "user", "no id"), (99, 1, "user", "again"), (99, 1, "user", "again")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = collections.defaultdict(list)
    for c, t, role, text in rows:
        want[c].append((t, role or "", text or ""))
    found = chat.format_chats(turns).withColumn("turns", chat.read_turns(F.col("formatted"))).collect()
    assert len(found) == len(want)
    for r in found:
        assert [(t.role, t.text) for t in r.turns] == [x[1:] for x in sorted(want[r.conv_id], key=lambda x: x[0])]
        assert "".join(p.text for p in r.pieces) == r.formatted
        assert sum(p.loss for p in r.pieces) == sum(x[1] == "assistant" for x in want[r.conv_id])
        runs = sum(i == 0 or a[1] != b[1] for i, (a, b) in enumerate(zip(want[r.conv_id], [None, *want[r.conv_id]])))
        assert sum(p.text.startswith("### ") and p.text.endswith(": ") and not p.loss for p in r.pieces) >= runs
    assert chat.format_chats(turns.where("false")).count() == 0


def brute(ids, vectors, asked, k):
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    for i in asked:
        cosines = np.round(units @ units[i], 12)
        yield ids[i], [int(ids[j]) for j in np.lexsort((ids, -cosines)) if j != i][:k]


@pytest.mark.parametrize("leaf, leaves", [(5_000, 1 << 16), (20, 1 << 16), (20, 4)])
def test_neighbours_recall(spark, sf01, monkeypatch, leaf, leaves):
    monkeypatch.setattr(neighbours, "LEAF", leaf)
    monkeypatch.setattr(neighbours, "LEAVES", leaves)  # with only 4, each is searched in parts
    table = read(spark, sf01, "embeddings")
    rows = table.toPandas()
    vectors = np.stack(rows["embedding"]).astype(float)
    units = dict(zip(rows["vec_id"], vectors / np.linalg.norm(vectors, axis=1)[:, None]))
    found = collections.defaultdict(list)
    for r in sorted(neighbours.nearest(table, F.col("vec_id") % 5 == 0).collect(), key=lambda r: r["rank"]):
        found[r.query_id].append(r.vec_id)
        assert r.score == pytest.approx(units[r.query_id] @ units[r.vec_id], abs=1e-12)
    want = dict(brute(rows["vec_id"].to_numpy(), vectors, np.flatnonzero(rows["vec_id"] % 5 == 0), 5))
    hits = sum(len(set(want[q]) & set(found[q])) for q in want)
    assert found.keys() == want.keys() and hits >= 0.93 * sum(map(len, want.values()))


def test_neighbours_of_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF", 20)
    dice = np.random.default_rng(6)
    good = [(i, dice.normal(size=6).tolist()) for i in range(60)] + [(i, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]) for i in range(100, 140)]
    bad = [(200, None), (201, [0.0] * 6), (202, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (203, [float("nan")] * 6), (204, [float("inf")] + [1.0] * 5), (205, [1.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame(good + bad, "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in neighbours.nearest(table, F.col("vec_id") % 10 == 0, k=3).collect()}
    assert [found[100, n][0] for n in (1, 2, 3)] == [101, 102, 103] and [found[130, n][0] for n in (1, 2, 3)] == [100, 101, 102]
    assert {q for q, _ in found} == {0, 10, 20, 30, 40, 50, 100, 110, 120, 130}
    # Vectors of another length are neighbours of each other alone; extra columns don't matter.
    short = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(300, 330)], table.schema)
    both = table.union(short).selectExpr("*", "vec_id as leaf", "vec_id as vector", "vec_id as part", "vec_id as reach")
    both = neighbours.nearest(both, F.col("vec_id") % 10 == 0, k=3).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in both if r.query_id < 300} == found
    assert [r.vec_id for r in sorted(both, key=lambda r: r["rank"]) if r.query_id == 310] == [311, 309, 312]
    few = neighbours.nearest(table.where("vec_id < 3"), F.col("vec_id") == 0)
    assert sorted(r["rank"] for r in few.collect()) == [1, 2]
    assert neighbours.nearest(table.where("false"), F.lit(True)).count() == 0
