"""Removing long strings that stand more than once in a corpus, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revledger.llm.suffixes import prefixes_shared, suffix_array
from revledger.llm.words import CODES, RATIO, SLICE, mixed, row_slices

#: Shorter strings are not looked for, so that one has room for a gram and others around it.
SHORTEST = 100
#: A string is dealt out by one of its grams, which have this part of its length.
GRAMS = 6
INVERSE = pow(RATIO, -1, 1 << 64)
#: Texts that a task copies together.
ROWS = 1_000
#: Bytes that share a suffix array.
SHARD = 1 << 20
#: Sections with the same gram that are compared in one suffix array. Larger crowds are compared string by string.
CROWD = 4_096

#: The bits that hold a place within the bytes that are read together.
PLACE = np.uint64((1 << 21) - 1)

Batches = Iterator[pa.RecordBatch]


@cache
def powers(of: int) -> np.ndarray:
    """The powers of a number modulo 2 to the 64, enough for what is read together."""
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(int(PLACE), of, np.uint64)))


def in_parts(batches: Batches) -> Batches:
    """The same rows in batches of ROWS at most."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            yield batch.slice(first, ROWS)


class Strings:
    """All strings of ``length`` bytes in many texts, by their place, and gathered in sections."""

    def __init__(self, length: int):
        self.length, self.gram = length, length // GRAMS

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Polynomial sums of all beginnings of the data."""
        return np.append(np.uint64(0), np.cumsum(CODES[data] * powers(RATIO)[: len(data)], dtype=np.uint64))

    def hashes(self, sums: np.ndarray, begin: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hashes of the bytes between places, which don't depend on where they stand."""
        return mixed((sums[end] - sums[begin]) * powers(INVERSE)[: len(sums)][begin])

    def sections(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First place, number of strings, key and hash of the sections that together hold every string once.

        A string's key is the least hash among its grams, so equal strings have the same key
        wherever they stand. Consecutive strings that have it from the same place make a
        section. No two of them are equal: the later one would have its key from further on.
        """
        count = len(data) - self.length + 1
        if count < 1:
            return (np.zeros(0, np.int64),) * 4
        sums = self.sums(data)
        grams = self.hashes(sums, slice(None, -self.gram), slice(self.gram, None))
        # The lowest bits of each hash give way to its place, so of equal ones the first is least.
        least = grams & ~PLACE | np.arange(len(grams), dtype=np.uint64)
        span, wide = 1, self.length - self.gram + 1
        while 2 * span <= wide:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        place = np.minimum(least[:count], least[wide - span : wide - span + count]) & PLACE
        changes = np.ones(count + 1, bool)
        changes[1:-1] = place[1:] != place[:-1]
        # No string begins in the last bytes of a text, and none reaches into the next one.
        changes[bounds[bounds <= count]] = True
        last = np.maximum(bounds[1:] - self.length + 1, bounds[:-1])
        changes[last[last <= count]] = True
        edges = np.flatnonzero(changes)
        begin, size = edges[:-1], np.diff(edges)
        whole = begin + self.length <= bounds[np.searchsorted(bounds, begin, "right")]
        begin, size = begin[whole], size[whole]
        return begin, size, grams[place[begin]], self.hashes(sums, begin, begin + size + self.length - 1) ^ size.astype(np.uint64)


def _sections(strings: Strings, once: bool) -> Callable[[Batches], Batches]:
    """Rows ``row, doc_id, text`` to the sections of their texts.

    ``n`` is how often a section stands in what is read together. With ``once`` it is given
    for the first of equal ones only, which adds up copies before they are shuffled.
    """

    def find(batches: Batches) -> Batches:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for first, data, bounds in row_slices(batch.column(2), fold=False):
                # A very long text is read in parts that overlap by all but one byte of a string.
                for begin in range(0, max(1, len(data)), SLICE):
                    part = data[begin : begin + SLICE + strings.length - 1] if len(bounds) == 2 else data
                    inside = np.array([0, len(part)]) if len(bounds) == 2 else bounds
                    at, size, key, section = strings.sections(part, inside)
                    n = np.ones(len(at), np.int64)
                    if once:
                        section, one, n = np.unique(section, return_index=True, return_counts=True)
                        at, size, key = at[one], size[one], key[one]
                    row = np.searchsorted(inside, at, "right") - 1
                    columns = [rows[first + row], at - inside[row] + begin, size, key.view(np.int64), section.view(np.int64), n]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["row", "at", "size", "key", "section", "n"])
                    if len(bounds) > 2:
                        break

    return find


def _cut(strings: Strings) -> Callable[[Batches], Batches]:
    """Rows ``row, doc_id, text, chosen`` to the chosen sections with their bytes."""

    def cut(batches: Batches) -> Batches:
        for batch in in_parts(batches):
            texts, several = batch.column(2).cast(pa.large_binary()).to_pylist(), batch.column(3).value_lengths().to_numpy()
            own = batch.column(3).flatten()
            at, row = own.field("at").to_numpy(), np.repeat(np.arange(len(texts)), several)
            end = at + own.field("size").to_numpy() + strings.length - 1
            body = [texts[i][a:b] for i, a, b in zip(row.tolist(), at.tolist(), end.tolist(), strict=True)]
            columns = [own.field("key"), own.field("section"), own.field("n"), pa.array(body, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "section", "n", "body"])

    return cut


def repeated_starts(bodies: list[bytes], often: np.ndarray, length: int) -> list[np.ndarray]:
    """In each of the bodies, the places where a string starts that the bodies hold more than once.

    ``often`` says how many times each body itself stands in the corpus.
    """
    size = np.fromiter(map(len, bodies), np.int64, len(bodies))
    begin = np.cumsum(size) - size
    text = np.frombuffer(b"".join(bodies), np.uint8)
    # Sections reach less than two lengths, so beyond that the order doesn't matter.
    order = suffix_array(text, 2 * length)
    shared = prefixes_shared(text, order, 3 * length, begin)
    times = np.repeat(often, size)
    times[np.arange(len(text)) - np.repeat(begin, size) > np.repeat(size, size) - length] = 0
    group = np.cumsum(shared[order] < length)
    again = np.zeros(len(text), bool)
    again[order] = np.bincount(group, times[order])[group] > 1
    again &= times > 0
    found = np.flatnonzero(again)
    return np.split(found - np.repeat(begin, size)[found], np.searchsorted(found, begin[1:]))


def _starts(length: int) -> Callable[[Batches], Batches]:
    """Rows ``key, section, n, body``, sorted by key, to the repeated starts of each section."""

    def compare(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        keys, sections, often, bodies = zip(*rows, strict=True)
        starts = repeated_starts(list(bodies), np.array(often), length)
        columns = [pa.array(keys, pa.int64()), pa.array(sections, pa.int64()), pa.array(starts, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["key", "section", "starts"])

    def find(batches: Batches) -> Batches:
        waiting: list[tuple[int, int, int, bytes]] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= SHARD and row[0] != waiting[-1][0]:
                    yield compare(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[3])
        if waiting:
            yield compare(waiting)

    return find


def _single_strings(strings: Strings) -> Callable[[Batches], Batches]:
    """Rows ``key, section, n, body`` to every string in them, by its hash."""

    def find(batches: Batches) -> Batches:
        for batch in batches:
            for key, section, n, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                hashes = strings.hashes(strings.sums(np.frombuffer(body, np.uint8)), slice(None, -strings.length), slice(strings.length, None))
                columns = [np.full(len(hashes), x) for x in (key, section, n)] + [np.arange(len(hashes)), hashes.view(np.int64)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["key", "section", "n", "start", "string"])

    return find


def _without(length: int) -> Callable[[Batches], Batches]:
    """Rows ``row, doc_id, text, found`` to what is left of each text."""

    def remove(batches: Batches) -> Batches:
        for batch in in_parts(batches):
            texts = batch.column(2).cast(pa.large_binary()).to_pylist()
            row, start, end = spans(batch.column(3))
            first = np.searchsorted(row, np.arange(len(texts) + 1)).tolist()
            start, end, kept = start.tolist(), end.tolist(), []
            for i, text in enumerate(texts):
                a, b = first[i], first[i + 1]
                if a < b:
                    text = b"".join([text[x:y] for x, y in zip([0, *end[a:b]], [*start[a:b], len(text)], strict=True)])
                kept.append(text)
            stretches = pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(np.subtract(end, start), pa.int64())], ["start", "length"])
            removed = pa.ListArray.from_arrays(pa.array(first, pa.int32()), stretches)
            columns = [batch.column(1), pa.array(map(len, texts), pa.int64()), removed, pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])

    def spans(found: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, start and end of the stretches that all repeated strings of a batch cover."""
        sections = found.flatten()
        several = np.repeat(np.arange(len(found)), found.value_lengths().fill_null(0).to_numpy())
        at, starts = sections.field("at").to_numpy(), sections.field("starts")
        count = starts.value_lengths().to_numpy()
        places = np.repeat(at, count) + starts.flatten().to_numpy()
        row = np.repeat(several, count)
        order = np.lexsort((places, row))
        row, places = row[order], places[order]
        if not len(row):
            return row, places, places
        new = np.flatnonzero((row[1:] != row[:-1]) | (places[1:] - places[:-1] > length)) + 1
        return row[np.append(0, new)], places[np.append(0, new)], places[np.append(new - 1, -1)] + length

    return remove


def remove_repeated_text(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row of ``docs``, over the whole text in UTF-8.

    A byte goes if a string of ``length`` bytes covers it that starts anywhere else too, in
    this text or another. Strings are compared as they stand in the input, and every copy
    goes. ``removed`` has the ``start`` and ``length`` of each stretch that goes, and
    ``kept`` the other bytes, which can end within a character.

    Texts are cut into sections by their content, and only sections with a gram that occurs
    again are compared: equal ones once, all with the same gram in one suffix array. Where
    more than CROWD different sections have the same gram, as around a passage that very many
    texts share, their strings are counted by hash instead, so no task gets them all.

    A null text counts as empty. Repeated rows are copies of each other, so of a long enough
    text nothing is left. Other columns are ignored.
    """
    if length < SHORTEST:
        raise ValueError(f"strings must have {SHORTEST} bytes or more")
    strings = Strings(length)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # All steps read this one exchange, so the rows keep their numbers and texts are shuffled once.
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text.alias("text")).repartition("row")
    schema = "row long, at long, size long, key long, section long, n long"
    # Dealt out by key, so the steps up to the choice of sections need no other shuffle.
    counted = texts.mapInArrow(_sections(strings, once=True), schema).repartition("key")
    place = [F.min("row").alias("row"), F.min_by("at", "row").alias("at"), F.min("size").alias("size")]
    distinct = counted.groupBy("key", "section").agg(F.sum("n").alias("n"), *place)
    of_key = Window.partitionBy("key")
    again = distinct.withColumns({"times": F.sum("n").over(of_key), "several": F.count("*").over(of_key)}).where("times > 1")
    chosen = F.struct("at", "size", "key", "section", "n", (F.col("several") > CROWD).alias("crowd"))
    chosen = again.groupBy("row").agg(F.collect_list(chosen).alias("chosen"))

    def bodies(which: Callable[[Column], Column]) -> DataFrame:
        own = texts.join(chosen, "row").withColumn("chosen", F.filter("chosen", which)).where(F.size("chosen") > 0)
        return own.mapInArrow(_cut(strings), "key long, section long, n long, body binary")

    few = bodies(lambda c: ~c["crowd"]).repartition("key").sortWithinPartitions("key")
    starts = few.mapInArrow(_starts(length), "key long, section long, starts array<long>").where(F.size("starts") > 0)
    many = bodies(lambda c: c["crowd"]).mapInArrow(_single_strings(strings), "key long, section long, n long, start long, string long")
    often = many.groupBy("string").agg(F.sum("n").alias("n")).where("n > 1")
    alike = many.join(often, "string", "left_semi").groupBy("key", "section").agg(F.collect_list("start").alias("starts"))
    starts = starts.unionByName(alike)
    everywhere = texts.mapInArrow(_sections(strings, once=False), schema).select("row", "at", "key", "section")
    found = everywhere.join(starts, ["key", "section"]).groupBy("row").agg(F.collect_list(F.struct("at", "starts")).alias("found"))
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary"
    return texts.join(found, "row", "left").mapInArrow(_without(length), schema)
