"""Near and exact duplicates against brute force."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from revledger.llm import near_duplicates as nd
from revledger.llm.components import components
from revledger.llm.exact_duplicates import DigestIndex, exact_duplicates


def simhash(text, k):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(items, linked):
    """Smallest item reachable from each, by comparing all pairs."""
    root = {i: i for i in items}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in items:
        for j in items:
            if i < j and linked(i, j):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in items}


def test_fingerprints_and_components(odd_docs):
    got = {r.doc_id: r for r in nd.near_duplicates(odd_docs).collect()}
    prints = {r.doc_id: simhash(r.text, 4) for r in odd_docs.select("doc_id", "text").collect()}
    assert {d: r.fingerprint for d, r in got.items()} == {d: f"{p:016x}" for d, p in prints.items()}
    want = roots(sorted(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {d: r.component_id for d, r in got.items()} == want


@pytest.mark.parametrize(("distance", "cell"), [(4, 16_384), (4, 5), (1, 16_384), (7, 16_384), (0, 16_384)])
def test_links_lose_no_component(spark, monkeypatch, distance, cell):
    monkeypatch.setattr(nd, "CELL", cell)
    dice = random.Random(distance)
    prints = {dice.getrandbits(64) for _ in range(60)}
    for p in list(prints):  # chains of small steps, and one crowd around a single fingerprint
        for _ in range(4):
            for b in dice.sample(range(64), dice.randint(1, distance + 2)):
                p ^= 1 << b
            prints.add(p)
    prints |= {p ^ 1 << dice.randrange(64) ^ 1 << dice.randrange(64) for _ in range(80)}
    prints = dict(enumerate(sorted(prints)))
    nodes = spark.createDataFrame([(n, nd.signed(p)) for n, p in prints.items()], "node long, print long")
    found = {r.node: r.root for r in components(nd.links(nodes, distance)).collect()} if distance else {}
    want = roots(list(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= distance)
    assert {n: found.get(n, n) for n in prints} == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 1000), (5, 5)], "a long, b long")
    want = {i: 0 for i in range(1, 301)} | {1000: 900}
    assert {r.node: r.root for r in components(links).collect()} == want


def test_equal_texts_and_which_stays(odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    groups = {}
    for r in rows:
        bare = (r.text or "").translate(dict.fromkeys(map(ord, " \t\n\v\f\r")))
        groups.setdefault(hashlib.sha256(bare.encode()).hexdigest(), []).append((-len(r.text or ""), r.doc_id))
    want = sorted((d, min(g)[1], len(g), h) for h, g in groups.items() for _, d in g)
    found = exact_duplicates(odd_docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    assert sorted(r.keep_id for r in found if r.kept) == sorted(min(g)[1] for g in groups.values())


def test_no_group_is_lost_between_batches(spark, monkeypatch):
    monkeypatch.setattr("revledger.llm.exact_duplicates.BATCH", 7)
    docs = spark.range(500).selectExpr("id as doc_id", "concat('text ', id % 300) as text")
    found = exact_duplicates(docs).collect()
    assert len(found) == 500 and sum(r.kept for r in found) == 300


def test_digest_index_against_a_dictionary():
    dice = random.Random(3)
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    index, live = DigestIndex(buckets=4), {}
    for step in range(12_000):
        digest = dice.choice(digests)
        if dice.random() < 0.4:
            assert index.remove(digest) == (live.pop(digest, None) is not None)
        else:
            index.put(digest, step)
            live[digest] = step
    assert dict(index) == live and index.size == len(live) and index.buckets > 4
    assert all(index.get(d) == live.get(d) for d in digests)


def test_empty_tables(odd_docs):
    none = odd_docs.where("false")
    assert nd.near_duplicates(none).count() == exact_duplicates(none).count() == 0


def test_bit_counts_of_many_shingles():
    text = " ".join(map(str, np.random.default_rng(1).integers(0, 99, 70_000)))
    assert nd.fingerprint(text.encode(), 4) == simhash(text, 4).to_bytes(8, "big")
