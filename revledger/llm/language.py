"""Language identification with n-gram filters that hold one bit per language."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lengths of the n-grams, in UTF-8 bytes.
SIZES = (3, 5)
#: Texts are handled in slices of about so many bytes, which bounds the memory of a task.
SLICE = 1 << 20
UNDETERMINED = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def words_of(text: str | None) -> bytes:
    """The letters of a text in lower case, words set apart by single blanks; empty if it has none."""
    text = NO_LETTERS.sub(" ", (text or "").lower()).strip()
    return f" {text} ".encode("utf-8", "replace") if any(map(str.isalpha, text)) else b""


def ngrams(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram of the texts as a number, and the position of its text."""
    gap = bytes(size)
    data = np.frombuffer(gap.join([*texts, b""]), np.uint8)
    owner = np.repeat(np.arange(len(texts)), [len(t) + size for t in texts])
    grams = np.full(max(0, len(data) - size + 1), size, np.uint64)
    for k in range(size):
        grams = grams << np.uint64(8) | data[k : k + len(grams)]
    inside = np.flatnonzero((data[: len(grams)] != 0) & (data[size - 1 :] != 0))
    return grams[inside], owner[inside]


def slices(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about SLICE bytes together, with the position of the first."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= SLICE or i == len(texts) - 1:
            yield start, texts[start : i + 1]
            start, held = i + 1, 0


@dataclass
class LanguageFilter:
    """A Bloom filter sliced by language: each row has one bit for every language.

    The rows that an n-gram hashes to, combined with AND, show all languages that contain it.
    """

    languages: list[str]
    rows: np.ndarray

    @classmethod
    def of(cls, languages: list[str], grams: np.ndarray, owners: np.ndarray) -> LanguageFilter:
        """``owners`` has the position in ``languages`` for each of ``grams``."""
        bits = max(10, int(16 * max(1, len(grams))).bit_length())
        made = cls(languages, np.zeros((1 << bits, -(-len(languages) // 8)), np.uint8))
        for at in made._hashes(grams):
            np.bitwise_or.at(made.rows, (at, owners // 8), (1 << owners % 8).astype(np.uint8))
        return made

    def _hashes(self, grams: np.ndarray) -> list[np.ndarray]:
        shift = np.uint64(65 - len(self.rows).bit_length())
        return [(grams ^ grams >> np.uint64(29)) * np.uint64(m) >> shift for m in MULTIPLIERS]

    def counts(self, grams: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """For each text and language, how many of the text's n-grams the filter shows."""
        first, second = self._hashes(grams)
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        found = []
        for column in range(self.rows.shape[1]):
            masks = self.rows[first, column] & self.rows[second, column]
            found.append(np.bincount(owner * 256 + masks, minlength=texts * 256).reshape(texts, 256) @ bits)
        return np.concatenate(found, axis=1)[:, : len(self.languages)]

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """For each text and language, the share of n-grams that the language contains.

        A filter also shows some n-grams that it was never given. Their expected share,
        from how full each language's slice is, is taken out.
        """
        bits = np.unpackbits(self.rows, axis=1, bitorder="little")[:, : len(self.languages)]
        false = bits.mean(axis=0) ** len(MULTIPLIERS)
        out = np.zeros((len(texts), len(self.languages)))
        for start, part in slices(texts):
            found, total = 0, 0
            for size in SIZES:
                grams, owner = ngrams(part, size)
                found = found + self.counts(grams, owner, len(part))
                total = total + np.bincount(owner, minlength=len(part))
            out[start : start + len(part)] = found / np.maximum(total, 1)[:, None]
        return np.clip((out - false) / (1 - false), 0, 1)


def learn(labelled: DataFrame, per_language: int = 5_000, capacity: int = 20_000) -> LanguageFilter:
    """A filter from the columns ``doc_id, text, lang``; rows without text or language are left out.

    The filter is fitted on a sample of about ``per_language`` texts of each language,
    chosen by a hash of the row. It keeps the n-grams that make up at least one in
    ``capacity`` of a language's n-grams, hence no more than ``capacity`` a language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", F.col("lang").cast("string"))
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilter.of([], np.zeros(0, np.uint64), np.zeros(0, np.int64))
    number = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])[F.col("lang")]
    rate = F.create_map(*[F.lit(x) for lang in languages for x in (lang, per_language / sizes[lang])])[F.col("lang")]
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < rate * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = [words_of(t) for t in batch.column(0).to_pylist()], batch.column(1).to_numpy()
            for start, part in slices(texts):
                for size in SIZES:
                    grams, owner = ngrams(part, size)
                    # The language takes the top byte and a half, which no n-gram reaches.
                    keys = grams | langs[start + owner].astype(np.uint64) << np.uint64(48)
                    keys, n = np.unique(keys, return_counts=True)
                    lang = (keys >> np.uint64(48)).astype(np.int32)
                    grams = (keys & np.uint64((1 << 48) - 1)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    counted = chosen.select("text", number.cast("int").alias("lang")).mapInArrow(count, "lang int, gram long, n long")
    counted = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = F.broadcast(counted.groupBy("lang").agg(F.sum("n").alias("total")))
    kept = counted.join(totals, "lang").where(F.col("n") * capacity >= F.col("total")).select("gram", "lang").toPandas()
    return LanguageFilter.of(languages, kept["gram"].to_numpy(np.uint64), kept["lang"].to_numpy(np.int64))


def language(spark: SparkSession, model: LanguageFilter, text: Column) -> Column:
    """A struct ``lang_pred, score, known_share`` for a whole text.

    The language that contains most of a text's n-grams wins; ties go to the first in the
    alphabet. ``known_share`` is its share of them, and ``score`` that share among the shares
    of all languages (0 if no n-gram is known). Null texts and texts without a letter are
    ``und`` with score 0, and so is every text when the model has no language.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, known_share double")
    def predict(column: pd.Series) -> pd.DataFrame:
        model, texts = shared.value, [words_of(t) for t in column]
        if not model.languages:
            return pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "known_share": 0.0}, index=column.index)
        shares = model.shares(texts)
        known, best = shares.max(axis=1), shares.argmax(axis=1)
        names = [model.languages[b] if t else UNDETERMINED for b, t in zip(best, texts, strict=True)]
        return pd.DataFrame({"lang_pred": names, "score": known / np.maximum(shares.sum(axis=1), 1e-12), "known_share": known})

    return predict(text.cast("string"))


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id, lang_pred, score, known_share`` for every row of ``docs``, as ``language`` gives them."""
    found = language(docs.sparkSession, model, F.col("text"))
    return docs.select(F.col("doc_id").cast("long"), found.alias("found")).select("doc_id", "found.*")


def fold(of: int) -> Column:
    """A document's fold among ``of``: the CRC-32 of its ``doc_id`` written as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of
