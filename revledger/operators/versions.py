"""Statements that were sent again with some records changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.binary import field_text, parse_signed
from ..sources import dbf

WHOLE = "decimal(38,0)"


def distinct_contents(files: DataFrame) -> DataFrame:
    """``file_id, modified, content_id, records, total`` for files with records.

    ``content_id`` is equal for files with the same records in any order, ``records`` has them
    sorted, and ``total`` adds up their amounts.
    """
    h = dbf.with_header(files).filter("complete_records > 0")
    cut = dbf.record_slices(*map(F.col, ["content", "header_length", "record_length", "complete_records"]))
    rows = h.select("file_id", "modified", F.array_sort(cut).alias("records"))
    amounts = F.transform("records", lambda r: parse_signed(field_text(r, dbf.AMOUNT_AT, dbf.AMOUNT_WIDTH)))
    total = F.aggregate(amounts, F.lit(0).cast(WHOLE), lambda a, x: (a + F.coalesce(x, F.lit(0))).cast(WHOLE))
    digest = F.sha2(F.array_join(F.transform("records", F.hex), " ").cast("binary"), 256)
    return rows.select("file_id", "modified", digest.alias("content_id"), "records", total.alias("total"))


def similar_contents(contents: DataFrame) -> DataFrame:
    """``a, b, shared`` for every two different contents that share half of their records or more.

    ``contents`` has ``content_id`` and ``records``. Records are ordered from the rarest to the
    commonest. Two contents that have enough in common share one of the first half of these,
    so only contents that meet at such a record are compared, and a record that many
    statements have brings few of them together. Each use of a repeated record is one of its own.
    """
    counts = contents.select("content_id", F.explode("records").alias("record")).groupBy("content_id", "record").count()
    uses = counts.select("content_id", "record", F.explode(F.sequence(F.lit(1).cast("long"), F.col("count"))).alias("use"))
    known = uses.groupBy("record", "use").agg(F.count("*").alias("contents")).filter("contents > 1")
    # What no other content has comes first in the order, without being looked up.
    uses = uses.join(known, ["record", "use"], "left").fillna(1, ["contents"])
    place = F.row_number().over(Window.partitionBy("content_id").orderBy("contents", "record", "use"))
    size = F.count("*").over(Window.partitionBy("content_id"))
    ranked = uses.withColumns({"place": place, "size": size})
    # To share half of all, two contents must share half of the larger one at least.
    first = ranked.filter((F.col("place") <= F.floor(F.col("size") / 2) + 1) & (F.col("contents") > 1))
    first = first.select("record", "use", F.col("content_id").alias("a"), F.col("size").alias("a_size"))
    other = first.withColumnsRenamed({"a": "b", "a_size": "b_size"})
    fits = (F.col("a") < F.col("b")) & (F.col("a_size") <= 2 * F.col("b_size")) & (F.col("b_size") <= 2 * F.col("a_size"))
    pairs = first.join(other, ["record", "use"]).filter(fits).select("a", "b", "a_size", "b_size").distinct()
    of_a = counts.withColumnsRenamed({"content_id": "a", "count": "a_count"})
    of_b = counts.withColumnsRenamed({"content_id": "b", "count": "b_count"})
    shared = pairs.join(of_a, "a").join(of_b, ["b", "record"]).groupBy("a", "b", "a_size", "b_size")
    shared = shared.agg(F.sum(F.least("a_count", "b_count")).alias("shared"))
    return shared.filter(3 * F.col("shared") >= F.col("a_size") + F.col("b_size")).select("a", "b", "shared")


def amended_statements(files: DataFrame) -> DataFrame:
    """Files whose records differ from those of their previous version, with what changed.

    Two files are versions of one statement if they share at least half of all records that
    either has, whatever their names and order. The previous version is the last one before
    the file, by time and then ``file_id``. Files with equal records are compared once.
    """
    sent = distinct_contents(files)
    contents = sent.groupBy("content_id").agg(F.first("records").alias("records"), F.first("total").alias("total"))
    pairs = similar_contents(contents.select("content_id", "records"))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared"))
    # Every file takes part in the line of versions of its own content and of each similar one.
    sent = sent.select("file_id", "modified", "content_id")
    own = sent.select(F.col("content_id").alias("line"), "*", F.lit(None).cast("long").alias("shared"))
    others = sent.join(both, F.col("content_id") == F.col("b")).select(F.col("a").alias("line"), *sent.columns, "shared")
    order = Window.partitionBy("line").orderBy("modified", "file_id")
    before = F.lag(F.struct("file_id", "content_id", "shared")).over(order)
    rows = own.unionByName(others).withColumn("previous", before)
    rows = rows.filter((F.col("content_id") == F.col("line")) & (F.col("previous.content_id") != F.col("line")))
    sizes = contents.select("content_id", F.size("records").cast("long").alias("size"), "total")
    was = sizes.withColumnsRenamed({"content_id": "was_id", "size": "was_size", "total": "was_total"})
    rows = rows.join(sizes, "content_id").join(was, F.col("previous.content_id") == F.col("was_id"))
    shared = F.col("previous.shared")
    return rows.select(
        "file_id",
        F.col("previous.file_id").alias("previous_file_id"),
        shared.alias("shared"),
        (F.col("was_size") - shared).alias("removed"),
        (F.col("size") - shared).alias("added"),
        (F.col("total") - F.col("was_total")).cast(WHOLE).alias("amount_change"),
    )
