"""Scoring texts with a hashed maximum-entropy language model over word classes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.llm.words import UNBROKEN, mixed, row_slices, split
from revledger.session import stored

#: The hash that stands for the end of a text.
END = np.uint64(1)
#: The commonest words have a class each, the end of a text has one, and the others are classed by their ending.
OWN_CLASSES, ENDING_CLASSES = 11, 20
CLASSES = OWN_CLASSES + 1 + ENDING_CLASSES
FEATURES = 1 << 15
#: Tokens for one gradient update, or scored together.
STEP = 8_192
#: Weights are summed over the tasks in so many parts.
PARTS = 64
#: Taken from the count of every known word, and given to unknown words of its class.
DISCOUNT = 0.5
#: Words with at least one in so many tokens are sent to every task, hence no more than this number.
COMMON = 1_000_000


def tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of texts as tokens: first row, rows, and for each token its hash, row and ending's class.

    The tokens of a text are its words and then END, with the class after the endings' own.
    """
    for first, data, bounds in row_slices(column):
        words, rows = split(data, bounds, UNBROKEN), len(bounds) - 1
        before = np.where(words.end - words.start > 1, data[words.end - 2], 0).astype(np.uint64)
        ending = mixed(before << np.uint64(8) | data[words.end - 1]) % np.uint64(ENDING_CLASSES)
        ends = np.searchsorted(words.row, np.arange(rows), "right")
        yield (
            first,
            rows,
            np.insert(words.hashes, ends, END),
            np.insert(words.row, ends, np.arange(rows)),
            np.insert(ending.astype(np.int64), ends, ENDING_CLASSES),
        )


def count_words(texts: DataFrame) -> DataFrame:
    """``word, ending, n`` of every distinct token in the column ``text``, summed in each slice before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, endings = [], []
            for _, _, words, _, ending in tokens(batch.column(0)):
                hashes.append(words)
                endings.append(ending)
            if hashes:
                words, first, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
                columns = [pa.array(words.view(np.int64)), pa.array(np.concatenate(endings)[first]), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["word", "ending", "n"])

    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "word long, ending long, n long")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Model:
    """The class weights for each hashed feature, and what the words of a class share."""

    top: np.ndarray
    bias: np.ndarray
    weights: np.ndarray

    def classes(self, words: np.ndarray, ending: np.ndarray) -> np.ndarray:
        """The class of each token: by its word if that is common, else by its ending."""
        if not len(self.top):
            return ending + OWN_CLASSES
        at = np.minimum(np.searchsorted(self.top, words), len(self.top) - 1)
        return np.where(self.top[at] == words, at, ending + OWN_CLASSES)

    @staticmethod
    def features(words: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Three hashed features a token: the word before, the one before that, and both together."""
        before = np.zeros((2, len(words)), np.uint64)
        for k in (1, 2):
            same = row[k:] == row[:-k]
            before[k - 1, k:] = np.where(same, words[:-k], 0)
        one, two = before * np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)
        return (mixed(np.stack([one, two, one ^ two])) >> np.uint64(49)).astype(np.int32)

    def logs(self, features: np.ndarray) -> np.ndarray:
        """Natural logarithms of the class probabilities for each column of features."""
        z = self.bias + self.weights[features[0]]
        z += self.weights[features[1]]
        z += self.weights[features[2]]
        z -= z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))

    def update(self, features: np.ndarray, classes: np.ndarray, seen: np.ndarray, rate: float, dice: np.random.Generator) -> None:
        """One gradient step; a feature's step shrinks with how often it was ``seen``.

        The gradient's expected part is estimated with one class drawn for each token from
        the model itself, so a step touches two weights a feature instead of one per class.
        """
        upto = np.cumsum(np.exp(self.logs(features)), axis=1)
        drawn = np.minimum((upto < dice.random((len(classes), 1), np.float32)).sum(axis=1), CLASSES - 1)
        seen += np.bincount(features.ravel(), minlength=FEATURES)
        step = (rate / np.sqrt(seen[features])).astype(np.float32)
        flat, at = self.weights.reshape(-1), features * CLASSES
        np.add.at(flat, (at + classes).ravel(), step.ravel())
        np.subtract.at(flat, (at + drawn).ravel(), step.ravel())


def train(texts: DataFrame, model: Model, rate: float = 0.3) -> Model:
    """Gradient updates over all texts: each task starts from the given weights and learns from its own rows.

    The tasks' weights are averaged, each feature by how much a task has learned about it.
    Only these sums, whose size is fixed, come to the driver.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        own, seen = Model(start.top, start.bias, start.weights.copy()), np.zeros(FEATURES)
        dice = np.random.default_rng(0)
        for batch in batches:
            for _, _, words, row, ending in tokens(batch.column(0)):
                features, classes = own.features(words, row), own.classes(words, ending)
                for at in range(0, len(words), STEP):
                    own.update(features[:, at : at + STEP], classes[at : at + STEP], seen, rate, dice)
        if seen.any():
            yield parts(np.column_stack([own.weights * seen[:, None], seen]))

    def parts(sums: np.ndarray) -> pa.RecordBatch:
        rows = [part.astype(np.float32).tobytes() for part in np.split(sums, PARTS)]
        return pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(rows, pa.binary())], ["part", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(sums.as_py(), np.float32)
        rows = [pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(rows, ["part", "sums"])

    schema = "part int, sums binary"
    learned = texts.select(F.col("text").cast("string")).mapInArrow(learn, schema)
    found = learned.repartition("part").mapInArrow(add, schema).collect()
    if not found:
        return model
    sums = np.concatenate([np.frombuffer(r.sums, np.float32) for r in sorted(found, key=lambda r: r.part)])
    sums = sums.reshape(FEATURES, CLASSES + 1)
    seen = sums[:, CLASSES:]
    return Model(model.top, model.bias, np.where(seen > 0, sums[:, :CLASSES] / np.maximum(seen, 1e-30), model.weights))


def score(docs: DataFrame, training: Column) -> DataFrame:
    """One row per row of ``docs``: its tokens and log10 probabilities under two models.

    Tokens are the words between blanks, A to Z in lower case, and one end; null texts
    count as empty. Both models learn from the rows where ``training`` holds.
    ``base_score`` adds up smoothed frequencies of single tokens. ``score`` is the model's:
    the probability of each token's class after the words before it, times the word's
    share of its class. All unknown words of a class count as one word there.

    Columns: ``doc_id, n_tokens, n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score, score``. Without training rows every token is unknown. Repeated rows are
    scored alike, and count as often as they occur.
    """
    texts = docs.where(training)
    counts = stored(count_words(texts), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("n") * COMMON >= total).select("word", "n").toPandas()
    words, n = common["word"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.float64)
    order = np.argsort(words)
    words, n = words[order], n[order]
    top = np.sort(words[np.lexsort((words, -n))[: OWN_CLASSES + 1]])
    top = top[top != END][:OWN_CLASSES]

    own = F.col("word").isin(top.view(np.int64).tolist())
    classed = counts.groupBy(F.when(own, F.col("word")).alias("own"), F.when(~own, F.col("ending")).alias("ending"))
    mass, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in classed.agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        at = r.ending + OWN_CLASSES if r.own is None else np.searchsorted(top, np.int64(r.own).view(np.uint64))
        mass[at], kinds[at] = r.n, r.kinds
    bias = np.log((mass + 1) / (mass + 1).sum()).astype(np.float32)
    model = train(texts, Model(top, bias, np.zeros((FEATURES, CLASSES), np.float32)))
    share = -np.log10(np.maximum(mass, 1))
    unknown = np.log10(np.where(kinds > 0, DISCOUNT * kinds, 1))
    shared = docs.sparkSession.sparkContext.broadcast((model, words, n, share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, common, n, share = shared.value
        for batch in batches:
            for first, rows, words, row, ending in tokens(batch.column(2)):
                features, classes = model.features(words, row), model.classes(words, ending)
                logs = share[classes]
                for at in range(0, len(words), STEP):
                    part = classes[at : at + STEP]
                    logs[at : at + STEP] += model.logs(features[:, at : at + STEP])[np.arange(len(part)), part] / np.log(10)
                at = np.minimum(np.searchsorted(common, words), max(0, len(common) - 1))
                known = common[at] == words if len(common) else np.zeros(len(words), bool)
                seen = n[at[known]]
                logs[known] += np.log10(seen - DISCOUNT)
                sums = [np.bincount(row[known], w, rows) for w in (None, np.log10(seen + 0.5))]
                rare, none = np.flatnonzero(~known), np.zeros(int((~known).sum()))
                ids = batch.column(0).slice(first, rows).to_numpy()
                columns = {
                    "row": np.concatenate([ids, ids[row[rare]]]),
                    "doc_id": pa.concat_arrays([batch.column(1).slice(first, rows), pa.nulls(len(rare), pa.int64())]),
                    "n_tokens": np.concatenate([np.bincount(row, minlength=rows), none.astype(np.int64)]),
                    "n_known": np.concatenate([sums[0], none.astype(np.int64)]),
                    "base": np.concatenate([sums[1], none]),
                    "model": np.concatenate([np.bincount(row, logs, rows), none]),
                    # Rows of whole texts get a key of their own, to spread over the tasks like the others.
                    "word": np.concatenate([mixed(ids.astype(np.uint64)), words[rare]]).view(np.int64),
                    "kind": np.concatenate([np.full(rows, -1), classes[rare]]).astype(np.int32),
                }
                yield pa.RecordBatch.from_pydict({k: pa.array(v) if isinstance(v, np.ndarray) else v for k, v in columns.items()})

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "row long, doc_id long, n_tokens long, n_known long, base double, model double, word long, kind int"
    rare = F.col("kind") >= 0
    found = rare & F.col("n").isNotNull()
    unknown_log = F.array(*[F.lit(float(x)) for x in unknown])[F.col("kind")]
    parts = rows.mapInArrow(run, schema).join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count_if(found)).alias("n_known"),
        (F.sum("base") + F.sum(F.when(rare, F.log10(F.coalesce("n", F.lit(0)) + 0.5)).otherwise(0.0))).alias("base"),
        (F.sum("model") + F.sum(F.when(found, F.log10(F.col("n") - DISCOUNT)).when(rare, unknown_log).otherwise(0.0))).alias("score"),
    )
    return parts.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        "score",
    )
