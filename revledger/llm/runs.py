"""Stretches of text that repeat themselves at once, found while a suffix automaton reads the words."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Multiplier for the hashes of several words in a row.
MIX = np.uint64(0x9E3779B97F4A7C15)
RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


class Reader:
    """A suffix automaton of the words read so far, whose link tree knows where each string last ended.

    The strings that end at the last word are the nodes on one path up to the root. Reading a
    word colours its path with its place. The tree is kept as a link-cut tree: every
    preferred path has one colour and is a splay tree by depth, so a path is recoloured in
    as many steps as it has colours, a logarithmic number on average.
    """

    def __init__(self) -> None:
        # Node 0 is none, node 1 the empty string.
        self.next: list[dict[Hashable, int]] = [{}, {}]
        self.length, self.link, self.colour = [0, 0], [0, 0], [-1, -1]
        self.up, self.left, self.right = [0, 0], [0, 0], [0, 0]
        self.last = 1
        self.size = 0

    def _node(self, length: int, steps: dict[Hashable, int], link: int, colour: int) -> int:
        for column, value in zip(
            (self.next, self.length, self.link, self.colour, self.up, self.left, self.right), (steps, length, link, colour, link, 0, 0), strict=True
        ):
            column.append(value)
        return len(self.length) - 1

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[p] == x:
            b = left[p] = right[x]
            right[x] = p
        else:
            b = right[p] = left[x]
            left[x] = p
        if b:
            up[b] = p
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x
        up[p], up[x] = x, g

    def _splay(self, x: int) -> None:
        """Make x the top of its splay tree, which has the colour of the whole path."""
        up, left, right = self.up, self.left, self.right
        top = x
        while (p := up[x]) and (left[p] == x or right[p] == x):
            g = up[p]
            if g and (left[g] == p or right[g] == p):
                self._rotate(p if (left[p] == x) == (left[g] == p) else x)
                top = g
            else:
                top = p
            self._rotate(x)
        self.colour[x] = self.colour[top]

    def read(self, word: Hashable) -> list[tuple[int, int]]:
        """Append a word; for each place where a string that ends here last ended, the longest such string."""
        steps, length, link, up, left = self.next, self.length, self.link, self.up, self.left
        new = self._node(self.size + 1, {}, 1, -1)
        p = self.last
        while p and word not in steps[p]:
            steps[p][word] = new
            p = link[p]
        if p:
            q = steps[p][word]
            if length[q] > length[p] + 1:
                # The shorter strings of q get a node of their own, above it on the same path.
                self._splay(q)
                copy = self._node(length[p] + 1, dict(steps[q]), link[q], -1)
                above = left[copy] = left[q]
                if above:
                    up[above] = copy
                left[q], up[copy], link[q] = copy, q, copy
                while p and steps[p].get(word) == q:
                    steps[p][word] = copy
                    p = link[p]
                q = copy
            link[new] = up[new] = q
        self.last = new
        self.size += 1
        return self._colour_path(new)

    def _colour_path(self, node: int) -> list[tuple[int, int]]:
        colour, right = self.colour, self.right
        found = []
        below = 0
        while node:
            self._splay(node)
            seen = colour[node]
            if right[node]:
                colour[right[node]] = seen
            right[node] = below
            if seen >= 0:
                found.append((seen, self.length[node]))
            below, node = node, self.up[node]
        colour[below] = self.size - 1
        return found


def runs_of(words: Sequence[Hashable], least: int) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run of at least ``least`` words, by start and then period.

    A run is a stretch of at least two periods that no neighbouring word continues, with the
    smallest period that it has. When a string of the last n words ended before, d places
    back, and n >= d, then the last n + d words have the period d: a square at least. That
    stretch starts at the same word for as long as the run goes on, which extends it.
    """
    reader = Reader()
    ends: dict[tuple[int, int], int] = {}
    for end, word in enumerate(words):
        for before, size in reader.read(word):
            if size >= end - before:
                ends[before - size + 1, end - before] = end
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items() if end - start + 1 >= least)


def repeated_stretches(words: Sequence[bytes], least: int) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches outside of which no word can be in a run of ``least`` words.

    Half of a run, ``least / 2`` words or more, stands again one period on, and both cover
    the run. So all its words are in a sequence of that many words that the text has twice.
    Sequences are compared by hash, which at worst lets a stretch in that has no run.
    """
    gram = -(-least // 2)
    if len(words) < least:
        return
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    several = len(words) - gram + 1
    grams = hashes[:several].copy()
    for k in range(1, gram):
        grams *= MIX
        grams ^= grams >> np.uint64(29)
        grams += hashes[k : k + several]
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    if not same.any():
        return
    cover = np.zeros(len(words) + 1, np.int64)
    twice = np.union1d(order[1:][same], order[:-1][same])
    cover[twice] += 1
    np.subtract.at(cover, twice + gram, 1)
    inside = np.concatenate(([False], np.cumsum(cover[:-1]) > 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    yield from edges[edges[:, 1] - edges[:, 0] >= least].tolist()


def find_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs``, over the whole text.

    ``runs`` has the ``start``, ``length`` and ``period`` of each run of at least ``least``
    words (see ``runs_of``), counted in words from 0. ``collapsed`` is the text's words with
    one space between them, keeping of each run only the first period: a word goes if any
    run has it after its first period. Words are what stands between blanks, and they are
    equal only if their bytes are.

    A null text counts as empty and has no runs. Repeated rows give repeated results, and
    other columns are ignored. Only stretches that can hold a run are read closely; memory
    for that grows with the longest of them.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, kept = [], []
            for text in batch.column(1).cast(pa.large_binary()):
                words = (text.as_py() or b"").split()
                own = [
                    (start + first, length, period)
                    for first, last in repeated_stretches(words, least)
                    for start, length, period in runs_of(words[first:last], least)
                ]
                if own:
                    stays = np.ones(len(words), bool)
                    for start, length, period in own:
                        stays[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(stays).tolist()]
                found.append([{"start": s, "length": n, "period": p} for s, n, p in own])
                kept.append(b" ".join(words))
            columns = [batch.column(0), pa.array(found, RUNS), pa.array(kept, pa.binary()).view(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, schema)


def run_digests(found: DataFrame) -> DataFrame:
    """Each text's number of runs, its longest run (the first of equally long ones), and checksums of the results.

    The longest run's ``start``, ``length``, ``period`` and ``exponent_milli`` (how many
    periods it has, in thousandths) are null where there is no run.
    """
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    said = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    told = found.withColumn("longest", F.array_max(order))
    return told.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(said.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
