"""DBF statement files decoded with built-in binary expressions (no Python UDF).

Layout: a little-endian header with the record count (4 bytes at 4), header
length (2 at 8) and record length (2 at 10); 32-byte field descriptors from
byte 32 up to a 0x0D terminator; fixed-width records from the header length.
A record holds a deletion flag (byte 0), the section (12), chapter (16-19),
paragraph (20-21), item (22-23) and a right-aligned amount in kopecks (24-40).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.binary import byte_at, byte_slice, field_text, held, latin1, le_uint, parse_signed

HEADER_BYTES = 12
AMOUNT_AT, AMOUNT_WIDTH = 24, 17


def header_columns(content: Column) -> list[Column]:
    return [
        le_uint(content, 4, 4).alias("record_count"),
        le_uint(content, 8, 2).cast("int").alias("header_length"),
        le_uint(content, 10, 2).cast("int").alias("record_length"),
    ]


def dbf_headers(files: DataFrame) -> DataFrame:
    """Record count, header length and record length of every file with a 12-byte header."""
    c = F.col("content")
    return files.filter(F.length(c) >= HEADER_BYTES).select("file_id", *header_columns(c))


def complete_records(length: Column, header_length: Column, record_length: Column, record_count: Column) -> Column:
    """How many of the announced records lie wholly inside the content."""
    fit = F.floor((length - header_length) / record_length)
    return F.when(
        record_length > 0, F.greatest(F.lit(0), F.least(record_count, fit)).cast("bigint")
    ).otherwise(F.lit(0).cast("bigint"))


def with_header(files: DataFrame) -> DataFrame:
    """Files with 12+ bytes and their header fields and complete-record count."""
    h = files.filter(F.length("content") >= HEADER_BYTES).select("*", *header_columns(F.col("content")))
    return h.withColumn(
        "complete_records",
        complete_records(F.length("content"), F.col("header_length"), F.col("record_length"), F.col("record_count")),
    )


def record_slices(content: Column, header_length: Column, record_length: Column, count: Column) -> Column:
    """The bytes of a file's first ``count`` records, as an array."""
    numbers = F.when(count > 0, F.sequence(F.lit(0).cast("bigint"), count - 1)).otherwise(F.array().cast("array<bigint>"))
    return held(
        lambda f: F.transform(f["numbers"], lambda i: f["data"].substr(f["skip"] + i * f["size"] + 1, f["size"])),
        data=content,
        skip=header_length,
        size=record_length,
        numbers=numbers,
    )


def dbf_records(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per complete record: ``record_no`` and the raw ``record`` bytes.

    Records are sliced before they are exploded, so the file content is not copied
    onto every record row.
    """
    h = with_header(files).filter(F.col("complete_records") > 0)
    sliced = record_slices(*map(F.col, ["content", "header_length", "record_length", "complete_records"]))
    out = h.select("file_id", *(keep or []), F.posexplode(sliced).alias("record_no", "record"))
    return out.withColumn("record_no", F.col("record_no").cast("int"))


def dbf_fields(files: DataFrame) -> DataFrame:
    """Field descriptors: number from 1, name (up to the first zero byte), type and width.

    Descriptors are the 32-byte blocks from byte 32 that end before the first
    block starting with 0x0D, or passing the header length or the content end.
    """
    h = files.filter(F.length("content") >= HEADER_BYTES).select(
        "file_id", "content", le_uint(F.col("content"), 8, 2).alias("header_length")
    )
    c = F.col("content")
    limit = F.least(F.col("header_length"), F.length(c))
    slots = F.greatest(F.floor((limit - 32) / 32), F.lit(0)).cast("int")
    numbers = F.sequence(F.lit(0), F.greatest(slots - 1, F.lit(0)))
    blocks = held(lambda f: F.transform(f["numbers"], lambda k: f["data"].substr(33 + k * 32, F.lit(32))), data=c, numbers=numbers)
    blocks = F.when(slots > 0, blocks).otherwise(F.array().cast("array<binary>"))
    x = h.select("file_id", blocks.alias("blocks"))
    bl = F.col("blocks")
    stop = F.array_position(F.transform(bl, lambda b: byte_at(b, 0) == 13), True)
    n = F.when(stop > 0, stop - 1).otherwise(F.size(bl)).cast("int")
    x = x.select("file_id", F.posexplode(F.slice(bl, F.lit(1), n)).alias("pos", "block"))
    b = F.col("block")
    name_bytes = byte_slice(b, 0, 11)
    return x.select(
        "file_id",
        (F.col("pos") + 1).cast("int").alias("field_no"),
        F.regexp_extract(latin1(name_bytes), "^([^\\x00]*)", 1).alias("name"),
        latin1(byte_slice(b, 11, 1)).alias("type"),
        byte_at(b, 16).alias("width"),
    )


def posting_fields(record: Column) -> list[Column]:
    """Typed posting fields of one statement record; code fields stay untrimmed."""
    amount_text = field_text(record, AMOUNT_AT, AMOUNT_WIDTH)
    return [
        field_text(record, 12, 1).alias("section"),
        field_text(record, 16, 4).alias("chapter"),
        field_text(record, 20, 2).alias("paragraph"),
        field_text(record, 22, 2).alias("item"),
        parse_signed(amount_text).alias("amount"),
        (field_text(record, 0, 1) == "*").alias("deleted"),
    ]


def header_or_zeros(content: Column) -> list[Column]:
    """Record count, header length and record length; zeros where the content is too short for a header."""
    fields = [le_uint(content, at, size) for at, size in ((4, 4), (8, 2), (10, 2))]
    return [F.when(F.length(content) >= HEADER_BYTES, f).otherwise(F.lit(0)).cast("bigint") for f in fields]


def ingested_amounts(content: Column) -> Column:
    """The amounts of a file's complete records that parse, as an array within the file's row."""
    count, header_length, record_length = header_or_zeros(content)
    n = complete_records(F.length(content), header_length, record_length, count)
    records = record_slices(content, header_length.cast("int"), record_length.cast("int"), n)
    amounts = F.transform(records, lambda record: parse_signed(field_text(record, AMOUNT_AT, AMOUNT_WIDTH)))
    return F.filter(amounts, lambda x: x.isNotNull())


def amount_problem(record: Column) -> Column:
    """'blank_amount', 'bad_amount' or null for a record's amount field."""
    t = F.trim(field_text(record, AMOUNT_AT, AMOUNT_WIDTH))
    return F.when(t == "", F.lit("blank_amount")).when(parse_signed(t).isNull(), F.lit("bad_amount"))


def integrity_columns(content: Column) -> list[Column]:
    """Header check, header fields, complete records, truncation and end marker of one file."""
    c = content
    size = F.length(c)
    big = size >= HEADER_BYTES
    rc = F.when(big, le_uint(c, 4, 4))
    hl = F.when(big, le_uint(c, 8, 2).cast("int"))
    rl = F.when(big, le_uint(c, 10, 2).cast("int"))
    ok = (size >= 32) & F.coalesce(hl >= 33, F.lit(False)) & F.coalesce(hl <= size, F.lit(False))
    done = F.when(ok, complete_records(size, hl, rl, rc)).otherwise(F.lit(0).cast("bigint"))
    return [
        ok.alias("header_ok"),
        rc.alias("record_count"),
        hl.alias("header_length"),
        rl.alias("record_length"),
        done.alias("complete_records"),
        (done < rc).alias("truncated"),
        ((size > 0) & (byte_at(c, size - 1) == 26)).alias("eof_marker"),
    ]


def integrity(files: DataFrame) -> DataFrame:
    """Structure checks of every file: header, record count against body, end marker."""
    return files.select("file_id", "file_name", *integrity_columns(F.col("content")))
