"""Contribution archives: ZIP files of fixed-offset contribution records.

Unzipping is the one step Spark has no built-in for. It runs on executors in
``mapInArrow`` with the standard-library ``zipfile``: one archive at a time,
one member at a time. Everything after that (record offsets,
amount parsing, totals) is built-in column expressions.

A member holds its record count (4 bytes, little-endian) at byte 4 and its
record length L (2 bytes) at byte 10; record k's amount is the 16 ASCII bytes
at offset 226 + k*L + 63.
"""

from __future__ import annotations

import io
import lzma
import struct
import sys
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.binary import field_text, held, le_uint, parse_signed
from ..functions.codes import folder_date
from ..session import ship_with_tasks

AMOUNT_BASE = 226 + 63
AMOUNT_WIDTH = 16
#: Amounts of 16 digits, for any number of records that a header can announce.
MONEY = "decimal(27,0)"

MEMBER_SCHEMA = "archive_id bigint, report_date date, readable boolean, member_name string, data binary"

_ARROW_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("report_date", pa.date32()),
        ("readable", pa.bool_()),
        ("member_name", pa.string()),
        ("data", pa.binary()),
    ]
)

#: Members are sent on once they hold so many bytes together.
BATCH_BYTES = 16 << 20
#: What ``zipfile`` raises for content that is no ZIP archive, and for a member that can't be read.
NOT_AN_ARCHIVE = (zipfile.BadZipFile, NotImplementedError, ValueError, OSError, EOFError, struct.error)
DAMAGED_MEMBER = (*NOT_AN_ARCHIVE, zlib.error, lzma.LZMAError, RuntimeError)


def _entries(content: bytes):
    """``readable, member name, data`` for each member, one at a time; see :func:`archive_entries`."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except NOT_AN_ARCHIVE:
        yield False, None, None
        return
    found = False
    for info in archive.infolist():
        if not info.is_dir():
            try:
                data = archive.read(info)
            except DAMAGED_MEMBER:
                continue
            found = True
            yield True, info.filename, data
    if not found:
        yield True, None, None


def _unzip_batches(batches):
    """Expand each archive to its members, one Arrow batch for every BATCH_BYTES of them."""
    rows, size = [], 0
    for batch in batches:
        columns = (batch.column("archive_id"), batch.column("report_date"), batch.column("content"))
        for archive_id, day, content in zip(*columns):
            for entry in _entries(content.as_py() or b""):
                rows.append((archive_id.as_py(), day.as_py(), *entry))
                size += len(entry[2] or b"")
                if size >= BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows):
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)


def archive_entries(archives: DataFrame) -> DataFrame:
    """Every readable member of every archive plus a marker row for archives without any.

    Only content that does not open as a ZIP archive is not ``readable``. A damaged or
    encrypted member is left out and the others still count. A readable archive without
    a readable member has one row with a null name. Running out of memory fails the task.

    Each row carries its archive's ``report_date`` (from the ``year=`` and
    ``day=`` folders of the path), so later steps never join back to the
    archives.
    """
    ship_with_tasks(sys.modules[__name__])
    a = archives.select("archive_id", folder_date(F.col("path")).alias("report_date"), "content")
    return a.mapInArrow(_unzip_batches, MEMBER_SCHEMA)


def zip_members(archives: DataFrame) -> DataFrame:
    """One row per member of each readable archive: its stored name and uncompressed bytes."""
    return archive_entries(archives).filter(F.col("member_name").isNotNull()).select(
        "archive_id", "member_name", "data"
    )


def _record_window(d):
    """How many announced records have their amount inside the member, and the record length."""
    size = F.length(d)
    has_header = size >= 12
    n = F.when(has_header, le_uint(d, 4, 4)).otherwise(F.lit(0))
    rec_len = F.when(has_header, le_uint(d, 10, 2)).otherwise(F.lit(0))
    room = size - F.lit(AMOUNT_BASE + AMOUNT_WIDTH)
    fit = F.when(rec_len > 0, F.floor(room / rec_len) + 1).otherwise(n)
    return F.when(room >= 0, F.least(n, fit)).otherwise(F.lit(0)).cast("bigint"), rec_len


def _amount(d, k, rec_len):
    return parse_signed(field_text(d, F.lit(AMOUNT_BASE) + k * rec_len, F.lit(AMOUNT_WIDTH)))


#: Record numbers made together. A damaged header can announce billions of them.
RECORD_BLOCK = 65_536


def contribution_records(members: DataFrame) -> DataFrame:
    """One row per record whose amount field lies inside its member, amount parsed.

    Amounts are space-trimmed signed integers; anything else is null.
    """
    count, rec_len = _record_window(F.col("data"))
    m = members.select("archive_id", "member_name", "data", count.alias("n"), rec_len.alias("rec_len")).filter("n > 0")
    m = m.withColumn("first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1, F.lit(RECORD_BLOCK).cast("bigint"))))
    numbers = F.sequence("first", F.least(F.col("first") + RECORD_BLOCK, F.col("n")) - 1)

    def record(m, k):
        return F.struct(k.cast("int").alias("record_no"), _amount(m["data"], k, m["rec_len"]).alias("amount"))

    # Amounts are cut before the explode, so no record's row carries its member's bytes.
    block = held(lambda m: F.transform(m["numbers"], lambda k: record(m, k)), data=F.col("data"), rec_len=F.col("rec_len"), numbers=numbers)
    return m.select("archive_id", "member_name", F.inline(block))


def member_records(data) -> "F.Column":
    """``struct(records, amount)`` of one member: its record count and the sum of its non-null amounts.

    ``amount`` is a decimal, since a damaged header can announce more money than a long
    holds, and null when no record has an amount. Computed inside the row, without
    exploding records. With record length 0 every record reads the same field, so the
    sum is the count times that amount and no array is built.
    """
    count, rec_len = _record_window(data)
    count = F.greatest(count, F.lit(0)).cast("bigint")
    return held(lambda m: _summed(m["data"], m["count"], m["rec_len"]), data=data, count=count, rec_len=rec_len)


def _summed(data, count, rec_len):
    last = F.when(rec_len > 0, F.greatest(count - 1, F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    amounts = F.transform(F.sequence(F.lit(0).cast("bigint"), last), lambda k: _amount(data, k, rec_len))
    present = F.filter(amounts, lambda x: x.isNotNull())
    summed = F.aggregate(present, F.lit(0).cast(MONEY), lambda acc, x: (acc + x).cast(MONEY))
    times = F.when(rec_len == 0, count).otherwise(F.lit(1)).cast("decimal(10,0)")
    amount = F.when((count > 0) & (F.size(present) > 0), (summed * times).cast(MONEY))
    return F.struct(count.alias("records"), amount.alias("amount"))


def member_flags(d) -> "F.Column":
    """``struct(empty, truncated)``: no record announced; an announced record's amount runs past the end."""
    has_header = F.length(d) >= 12
    n = F.when(has_header, le_uint(d, 4, 4)).otherwise(F.lit(0))
    rec_len = F.when(has_header, le_uint(d, 10, 2)).otherwise(F.lit(0))
    last_end = F.lit(AMOUNT_BASE + AMOUNT_WIDTH) + (n - 1) * rec_len
    return F.struct((n == 0).alias("empty"), ((n > 0) & (last_end > F.length(d))).alias("truncated"))
