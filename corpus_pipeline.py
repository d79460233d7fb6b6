"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents that the one before kept. All but the last return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revledger.llm import exact_duplicates as exact
from revledger.llm import language, mixing, near_duplicates, packing
from revledger.llm.tables import read
from revledger.session import stored

#: A text fits no language if none contains this share of its n-grams.
LEAST_KNOWN_SHARE = 0.1


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language: those with letters, and n-grams that some language has."""
    found = language.language(spark, language.learn(docs), F.col("text"))
    fits = (found["lang_pred"] != language.UNDETERMINED) & (found["known_share"] >= LEAST_KNOWN_SHARE)
    return docs.where(fits)


def numbered(docs: DataFrame) -> DataFrame:
    """``row, doc``: every document as one struct, under a hash of its id and text.

    Rows are so kept and dropped as rows, even if ids repeat or are missing. The hash is the
    same whenever the documents are read, and rows that share it are told apart by text.
    """
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct("*").alias("doc"))


def texts(rows: DataFrame, *others: str) -> DataFrame:
    """The numbered texts as the operators take them, with the row's number as ``doc_id``."""
    return rows.select(F.col("row").alias("doc_id"), *[F.col(f"doc.{c}") for c in ("text", *others)])


def only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose ``row`` is among the kept ones, repeated rows once."""
    again = F.row_number().over(Window.partitionBy("row", "doc.text").orderBy("row"))
    return rows.join(kept, "row", "left_semi").withColumn("again", again).where("again = 1").select("doc.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts: of the longest, the one with the smallest ``doc_id``."""
    rows = numbered(docs)
    found = exact.exact_duplicates(rows.select("row", "doc.doc_id", "doc.text"), number="row")
    return only(rows, found.where("kept").select("row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate component: the one with the smallest ``doc_id``, missing ones last."""
    rows = numbered(docs)
    found = near_duplicates.near_duplicates(texts(rows), shingle=4, distance=4)
    found = found.groupBy(F.col("doc_id").alias("row")).agg(F.min("component_id").alias("component"))
    named = rows.groupBy("row").agg(F.min("doc.doc_id").alias("id")).join(found, "row")
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"]
    return only(rows, named.groupBy("component").agg(first.alias("row")).select("row"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that keeps every source at its target weight.

    The schedule is dealt to the partitions in consecutive stretches, so the order holds
    within each file that is written. Repeated rows follow each other.
    """
    rows = numbered(docs)
    places = mixing.mix(texts(rows, "source")).groupBy(F.col("doc_id").alias("row"))
    places = stored(places.agg(F.min(F.struct("slot", "place")).alias("at")), "mix")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stretch = (places.agg(F.max("at.slot")).first()[0] or 0) // parts + 1
    placed = rows.join(places.hint("shuffle_hash"), "row")
    part = F.floor(F.col("at.slot") / stretch).cast("int")
    return placed.repartitionById(parts, part).sortWithinPartitions("at").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into training sequences of 1024, in the order of the documents."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    ranks, special = packing.read_ranks(f"{vocabulary}.tiktoken"), packing.read_special(f"{vocabulary}.json")
    return packing.pack(docs, ranks, special, length=1024)


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; each stage's result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
