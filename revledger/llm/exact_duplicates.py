"""Exact duplicates through an index of live digests behind a cuckoo filter."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.session import stored

#: Deleted before texts are compared: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
SLOTS = 4
KICKS = 200
#: Groups that a task sends on together.
BATCH = 50_000


class DigestIndex:
    """Digests and their entries in a cuckoo filter whose slots keep the stored keys.

    A digest has two possible buckets of four slots. The filter compares 16-bit tags first,
    and only a hit reads the digest stored in that slot. Adding may push others to their
    second bucket; when that runs on for too long, the index is rebuilt at twice the size
    from its stored keys.
    """

    def __init__(self, buckets: int = 1024):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.buckets, self.size = buckets, 0
        self.tags = array("H", bytes(2 * SLOTS * buckets))
        self.rows: list[tuple[bytes, Any] | None] = [None] * (SLOTS * buckets)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        """Tag (never 0, which marks a free slot) and both buckets, from separate bytes of the digest."""
        tag = int.from_bytes(digest[-2:], "big") or 1
        home = int.from_bytes(digest[-10:-2], "big") % self.buckets
        return tag, home, self._other(home, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return (tag * 0x9E3779B1 - bucket) % self.buckets

    def _find(self, digest: bytes) -> int:
        tag, *both = self._places(digest)
        for bucket in both:
            for slot in range(SLOTS * bucket, SLOTS * (bucket + 1)):
                if self.tags[slot] == tag and self.rows[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes) -> Any:
        """The digest's entry, or None."""
        slot = self._find(digest)
        return None if slot < 0 else self.rows[slot][1]

    def put(self, digest: bytes, entry: Any) -> None:
        """Insert the digest, or replace its entry."""
        slot = self._find(digest)
        if slot >= 0:
            self.rows[slot] = (digest, entry)
            return
        row: tuple[bytes, Any] | None = (digest, entry)
        while row := self._settle(row):
            rows = [row, *self]
            self._clear(2 * self.buckets)
            for row in rows[1:]:
                self.put(*row)
            row = rows[0]
        self.size += 1

    def _settle(self, row: tuple[bytes, Any]) -> tuple[bytes, Any] | None:
        """Place a row, moving others if need be; the row left without a slot, if any."""
        tag, home, other = self._places(row[0])
        bucket = home
        for kick in range(KICKS):
            for b in (bucket, other):
                for slot in range(SLOTS * b, SLOTS * (b + 1)):
                    if not self.tags[slot]:
                        self.tags[slot], self.rows[slot] = tag, row
                        return None
            slot = SLOTS * other + kick % SLOTS
            tag, self.tags[slot] = self.tags[slot], tag
            row, self.rows[slot] = self.rows[slot], row
            bucket, other = other, self._other(other, tag)
        return row

    def remove(self, digest: bytes) -> bool:
        """Delete a digest; whether it was there."""
        slot = self._find(digest)
        if slot < 0:
            return False
        self.tags[slot], self.rows[slot] = 0, None
        self.size -= 1
        return True

    def __iter__(self) -> Iterator[tuple[bytes, Any]]:
        return (row for row in self.rows if row)


def merged(index: DigestIndex, arrivals: Iterable[tuple]) -> DigestIndex:
    """Add arrivals ``digest, chars, doc_id, row, copies``: copies add up, the best row of a digest stays.

    The best row has the most characters, then the smallest ``doc_id`` (null last), then the first row.
    """
    for digest, chars, doc_id, row, copies in arrivals:
        mine = (-chars, doc_id is None, doc_id or 0, row)
        held = index.get(digest)
        index.put(digest, (min(mine, held[0]), copies + held[1]) if held else (mine, copies))
    return index


def _group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The groups among a task's arrivals, in the columns in which they came."""
    index, schema = DigestIndex(), None
    for batch in batches:
        schema = batch.schema
        merged(index, zip(*(c.to_pylist() for c in batch.columns), strict=True))
    rows = iter(index)
    while part := list(islice(rows, BATCH)):
        found = [(d, -best[0], None if best[1] else best[2], best[3], n) for d, (best, n) in part]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)


def exact_duplicates(docs: DataFrame, number: str | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are the same after deleting blanks (``BLANKS``); null counts
    as empty. Of equal texts, the row with the most characters stays, then the smallest
    ``doc_id``; of rows repeated with both, exactly one. A null ``doc_id`` comes last.
    ``number`` names a column of whole numbers that tells rows apart; the result then has it too.

    Every task first groups the digests of its own rows in an index, so a text repeated
    in a third of all rows reaches its final index once per task, not once per row.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digests = stored(
        docs.select(
            F.sha2(F.translate(text, BLANKS, "").cast("binary"), 256).alias("text_sha256"),
            F.char_length(text).cast("long").alias("chars"),
            F.col("doc_id").cast("long"),
            (F.col(number).cast("long") if number else F.monotonically_increasing_id()).alias("row"),
        ),
        "digests",
    )
    schema = "digest binary, chars long, doc_id long, row long, copies long"
    rows = digests.select(F.unhex("text_sha256").alias("digest"), "chars", "doc_id", "row", F.lit(1).cast("long").alias("copies"))
    groups = rows.mapInArrow(_group, schema).repartition("digest").mapInArrow(_group, schema)
    best = groups.select(
        F.lower(F.hex("digest")).alias("text_sha256"),
        F.col("doc_id").alias("keep_id"),
        F.col("row").alias("keep_row"),
        F.col("copies").alias("group_size"),
    )
    kept = (F.col("row") == F.col("keep_row")).alias("kept")
    told = [F.col("row").alias(number)] if number else []
    return digests.join(best, "text_sha256").select("doc_id", "keep_id", "group_size", kept, "text_sha256", *told)
