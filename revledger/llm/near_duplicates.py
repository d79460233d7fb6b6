"""Near-duplicate documents by SimHash fingerprints, searched with a pigeonring filter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.llm.components import components
from revledger.session import stored

SEED = 42
#: Fingerprints compared in one cell of a search bucket; fuller buckets are split into cells.
CELL = 16_384


def fingerprint(text: bytes, shingle: int) -> bytes:
    """The 64-bit SimHash of a text's word shingles, big-endian.

    Words are runs of non-blank bytes, A to Z in lower case. A text of fewer words than
    a shingle is one shingle; a text without words has the fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    shingle = min(shingle, len(words))
    spans = zip(starts[: len(words) - shingle + 1].tolist(), ends[shingle - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in spans]), np.uint8)
    total = len(hashes) // 8
    counts = np.zeros(64, np.int64)
    for at in range(0, total, 65_025):
        bits = np.unpackbits(hashes[8 * at : 8 * (at + 65_025)]).reshape(-1, 64)
        whole = len(bits) // 255 * 255
        # Blocks of 255 rows add up in single bytes, which is several times faster.
        blocks = np.add.reduce(bits[:whole].reshape(-1, 255, 64), axis=1, dtype=np.uint8)
        counts += blocks.sum(axis=0, dtype=np.int64) + bits[whole:].sum(axis=0, dtype=np.int64)
    return np.packbits(2 * counts > total).tobytes()


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, print`` (the fingerprint as a signed long) of every whole text; null counts as empty."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = b"".join(fingerprint(t.as_py() or b"", shingle) for t in texts)
            longs = np.frombuffer(prints, ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(longs)], ["doc_id", "print"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(convert, "doc_id long, print long")


class Ring:
    """The pigeonring over ``distance + 1`` segments of a fingerprint.

    If two fingerprints differ in at most ``distance`` bits, some segment starts a chain
    around the ring whose first n segments differ in at most n - 1 bits, for every n. So
    the first segment is equal, and the second differs in at most one bit: of its three
    parts, two are equal. Each probe searches by one first segment and two such parts.
    """

    def __init__(self, distance: int):
        edges = np.linspace(0, 64, distance + 2).round().astype(int).tolist()
        segments = [self._mask(a, b) for a, b in zip(edges, edges[1:], strict=False)]
        self.probes: list[int] = []
        chains = []
        for i, first in enumerate(segments):
            chain = np.bitwise_or.accumulate(np.array(segments[i:] + segments[:i], np.uint64))
            j = (i + 1) % len(segments)
            cuts = np.linspace(edges[j], edges[j + 1], 4).round().astype(int).tolist()
            for a, b in zip(cuts, cuts[1:], strict=False):
                self.probes.append(first | segments[j] & ~self._mask(a, b))
                chains.append(chain)
        self.chains = np.array(chains)

    @staticmethod
    def _mask(a: int, b: int) -> int:
        return (1 << b) - (1 << a)

    def near(self, probe: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Positions whose fingerprints in ``a`` and ``b`` keep every budget of the probe's chain.

        The last link of a chain is the whole fingerprint, so this ends with the full check.
        """
        left, differ = np.arange(len(a)), a ^ b
        for n in range(1, self.chains.shape[1]):
            keep = np.bitwise_count(differ & self.chains[probe[left], n]) <= n
            left, differ = left[keep], differ[keep]
        return left


def signed(mask: int) -> int:
    """The same 64 bits as a signed number."""
    return mask - (1 << 64) if mask >> 63 else mask


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[np.ndarray]]:
    """Columns of sorted batches, re-cut so that rows equal in the first ``keys`` columns stay together."""
    rest = None
    for batch in batches:
        rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if rest is not None:
            rows = [np.concatenate(x) for x in zip(rest, rows, strict=True)]
        if not len(rows[0]):
            continue
        last = np.logical_and.reduce([c == c[-1] for c in rows[:keys]])
        cut = len(last) - int(last.sum())
        if cut:
            yield [c[:cut] for c in rows]
        rest = [c[cut:] for c in rows]
    if rest is not None:
        yield rest


def stars(group: np.ndarray, probe: np.ndarray, prints: np.ndarray, ring: Ring) -> np.ndarray:
    """For each row the first row of its group that links of near fingerprints lead to."""
    root = np.arange(len(group))
    at, step = root, 0
    while len(at):
        step += 1
        at = at[: np.searchsorted(at, len(group) - step)]
        at = at[group[at] == group[at + step]]
        near = at[ring.near(probe[at], prints[at], prints[at + step])]
        while len(near := near[root[near] != root[near + step]]):
            a, b = root[near], root[near + step]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, up := root[root]):
                root = up
    return root


def links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect the same nodes as all pairs of fingerprints within the distance.

    ``nodes`` has distinct fingerprints: ``node, print``. Buckets of equal probed bits are
    dealt out over the cluster; each gives at most one link a row, never its pairs. A bucket
    of more than CELL rows is split into blocks, and every two blocks meet in a cell of
    their own, so no task holds or compares more than about two blocks.
    """
    ring = Ring(distance)
    probes = F.array(*[
        F.struct(F.lit(i).alias("probe"), F.col("print").bitwiseAND(F.lit(signed(p))).alias("bits"))
        for i, p in enumerate(ring.probes)
    ])
    keyed = nodes.select("node", "print", F.inline(probes))
    full = keyed.groupBy("probe", "bits").count().where(F.col("count") > CELL)
    blocks = F.ceil(F.col("count") / CELL).cast("int")
    own = F.pmod(F.xxhash64("print"), blocks).cast("int")
    cells = F.when(F.col("count").isNull(), F.array(F.struct(F.lit(0).alias("x"), F.lit(0).alias("y")))).otherwise(
        F.transform(
            F.sequence(F.lit(0), blocks - 1),
            lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y")),
        )
    )
    dealt = keyed.join(full, ["probe", "bits"], "left").select("probe", "bits", F.inline(cells), "node", "print")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *keys, node, prints in whole_groups(batches, 4):
            new = np.zeros(len(node), bool)
            for key in keys:
                new[1:] |= key[1:] != key[:-1]
            root = stars(np.cumsum(new), keys[0], prints.view(np.uint64), ring)
            hung = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(node[hung]), pa.array(node[root[hung]])], ["a", "b"])

    key = ["probe", "bits", "x", "y"]
    return dealt.repartition(*key).sortWithinPartitions(*key, "node").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint, component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` that links lead to, its own included.
    ``fingerprint`` is given as 16 hexadecimal digits.

    Null and blank texts have the fingerprint zero and are linked like any other. Rows
    without a ``doc_id`` get a null ``component_id`` and link nothing. Repeated rows give
    repeated results. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("node")).where("node is not null"), "nodes")
    if distance:
        roots = components(links(nodes, distance))
        nodes = nodes.join(roots, "node", "left").withColumn("node", F.coalesce("root", "node")).select("print", "node")
    return prints.join(nodes, "print", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("node")).alias("component_id"),
    )
