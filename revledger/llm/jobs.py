"""Ready jobs over a data folder, one for each corpus operation."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revledger.llm import clusters
from revledger.llm import exact_duplicates as exact
from revledger.llm import language, language_model, licenses, mixing, near_duplicates, neighbours, packing, repeated_text, token_counts
from revledger.llm.tables import read
from revledger.session import stored


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate component: 4-word shingles, up to 4 differing bits."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), shingle=4, distance=4)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from labelled documents outside the held-out fold."""
    docs = read(spark, folder, "documents")
    held_out = language.fold(4) == 2
    model = language.learn(docs.where(~held_out))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "known_share")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability, under a model that learns from all but the held-out fold."""
    docs = read(spark, folder, "documents")
    held_out = language.fold(5) == 1
    found = language_model.score(docs, ~held_out)
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return found.select("doc_id", held_out.alias("held_out"), *columns)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How many tokens each document has under a unigram vocabulary from the folder ``tokenizers``."""
    return token_counts.count_tokens(read(spark, folder, "documents"), token_counts.zipf_scores(ranks_in(tokenizers)))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors by cosine for every fiftieth vector."""
    return neighbours.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return licenses.scan_licenses(read(spark, folder, "documents"))


def ranks_in(tokenizers: str | None) -> dict[bytes, int]:
    """The byte-level vocabulary in a folder of tokenizer files; by default TOKENIZER_DIR names it."""
    return packing.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def special_in(tokenizers: str | None) -> dict[str, int]:
    """The special tokens of the same vocabulary."""
    return packing.read_special(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens, with a checksum of each piece's ids."""
    docs = read(spark, folder, "documents")
    pieces = packing.pack(docs, ranks_in(tokenizers), special_in(tokenizers), length=1024)
    return pieces.select(
        "doc_id",
        "start",
        F.floor(F.octet_length("ids") / 4).alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts that are equal but for blanks, and which document stays."""
    return exact.exact_duplicates(read(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's slot in a stream that keeps each source at its target weight."""
    return mixing.mix(read(spark, folder, "documents"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster among 8, its squared distance, the inertia, and a digest of its centroid."""
    found, centroids = clusters.cluster_vectors(read(spark, folder, "embeddings"))
    found = stored(found, "clusters")
    inertia = F.sum(F.col("distance").cast("decimal(38,0)"))
    own = {r["cluster"]: int(r["sum"]) for r in found.groupBy("cluster").agg(inertia.alias("sum")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    # One value for each cluster, looked up by its number. A sum that no long holds is null.
    of_cluster = lambda values, kind: F.get(F.array(*[F.lit(str(v)) for v in values]).cast("array<string>"), F.col("cluster")).try_cast(kind)
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster([own.get(c, 0) for c in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(str(sum(own.values()))).try_cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document are in strings of 200 bytes that stand elsewhere too, and a digest of the rest."""
    found = repeated_text.remove_repeated_text(read(spark, folder, "documents"), length=200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
