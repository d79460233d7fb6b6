"""Token counts under a unigram vocabulary, computed once for each shared beginning of words."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.llm.words import CODES, RATIO, UNBROKEN, row_slices, split

INVERSE = pow(RATIO, -1, 1 << 64)
#: Longer words are segmented one by one, since a trie would take a level for each of their bytes.
LONG = 40
#: Bytes of long words for which pieces are looked up together.
PART = 1 << 18


def zipf_scores(ranks: Mapping[bytes, int]) -> dict[bytes, float]:
    """Log probabilities for a ranked vocabulary that comes without any: one over the rank.

    Single bytes rank last. They are there to spell what no other piece covers.
    """
    total = np.log(np.sum(1 / np.arange(2, len(ranks) + 2)))
    order = sorted(ranks, key=lambda piece: (len(piece) == 1, ranks[piece]))
    return {piece: float(-np.log(i + 2) - total) for i, piece in enumerate(order)}


def powers(of: int, n: int) -> np.ndarray:
    """The first n powers of a number, modulo 2 to the 64."""
    out = np.full(n, of, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Vocabulary:
    """Pieces by the hash of their bytes, with a coarse table that rules out most other strings."""

    def __init__(self, scores: Mapping[bytes, float]):
        hashes = np.array([int((CODES[list(p)] * powers(RATIO, len(p))).sum(dtype=np.uint64)) for p in scores], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.scores = hashes[order], np.array(list(scores.values()))[order]
        self.lengths = np.unique([len(p) for p in scores]).tolist()
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that are pieces, and the pieces' scores."""
        left = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[left]), len(self.hashes) - 1)
        same = self.hashes[at] == hashes[left]
        return left[same], self.scores[at[same]]


def segment(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Pieces in the likeliest segmentation of each of the sorted words, and its log probability.

    The words make up a trie, walked one level of bytes at a time. Every node stands for the
    words that share its prefix, and its best score follows from nodes above it, so a
    shared prefix is segmented once. Of equally likely segmentations the one whose last
    piece is shortest counts.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    if size.max(initial=0) > LONG:
        counts, logs = np.zeros(len(words), np.int64), np.zeros(len(words))
        for way, chosen in ((segment, size <= LONG), (segment_long, size > LONG)):
            counts[chosen], logs[chosen] = way([words[i] for i in np.flatnonzero(chosen)], vocabulary)
        return counts, logs
    begin = np.cumsum(size) - size
    data = np.frombuffer(b"".join(words), np.uint8)
    depth = int(size.max(initial=0))
    up, down = powers(RATIO, depth + 1), powers(INVERSE, depth + 1)
    counts, logs = np.zeros(len(words), np.int64), np.zeros(len(words))
    # By depth: the hash, the best score and the number of pieces of the prefix of every word.
    prefix = {0: (np.zeros(len(words), np.uint64), np.zeros(len(words)), np.zeros(len(words), np.int64))}
    shared = np.arange(len(words)) > 0
    for d in range(1, depth + 1):
        alive = np.flatnonzero(size >= d)
        byte = np.zeros(len(words), np.int64)
        byte[alive] = data[begin[alive] + d - 1]
        shared[1:] &= (byte[1:] == byte[:-1]) & (size[1:] >= d) & (size[:-1] >= d)
        new = ~shared[alive]
        nodes, owner = alive[new], np.cumsum(new) - 1
        hashes = prefix[d - 1][0][nodes] + CODES[byte[nodes]] * up[d - 1]
        best, pieces = np.full(len(nodes), -np.inf), np.zeros(len(nodes), np.int64)
        for length in vocabulary.lengths:
            if length > d:
                break
            before = prefix[d - length]
            at, score = vocabulary.find((hashes - before[0][nodes]) * down[d - length])
            score = score + before[1][nodes[at]]
            better = score > best[at]
            at = at[better]
            best[at], pieces[at] = score[better], before[2][nodes[at]] + 1
        level = (np.zeros(len(words), np.uint64), np.zeros(len(words)), np.zeros(len(words), np.int64))
        for column, values in zip(level, (hashes, best, pieces), strict=True):
            column[alive] = values[owner]
        prefix[d] = level
        prefix.pop(d - vocabulary.lengths[-1], None)
        ended = alive[size[alive] == d]
        logs[ended], counts[ended] = level[1][ended], level[2][ended]
    return counts, logs


def segment_long(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The same as ``segment`` in time and memory that don't depend on how long a word is.

    The words follow each other with a byte between them. Pieces are found for many places at
    once, and then the best score of each place follows from those before it.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    starts = ends - size
    data = np.frombuffer(b"\0".join(words), np.uint8)
    reach = vocabulary.lengths[-1]
    up, down = powers(RATIO, PART + reach), powers(INVERSE, PART + reach)
    logs: list[float] = []
    counts: list[int] = []
    found_logs, found_counts = np.zeros(len(words)), np.zeros(len(words), np.int64)
    for first in range(0, len(data) + 1, PART):
        last, begin = min(first + PART, len(data) + 1), max(0, first - reach)
        part = data[begin : last - 1]
        between = np.zeros(len(part) + 1, np.int64)
        gaps = ends[np.searchsorted(ends, begin) : np.searchsorted(ends, last - 1)]
        between[gaps - begin + 1] = 1
        between = np.cumsum(between)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(CODES[part] * up[: len(part)], dtype=np.uint64)))
        pieces = []
        for length in vocabulary.lengths:
            if length > len(part):
                break
            at, score = vocabulary.find((sums[length:] - sums[:-length]) * down[: len(part) - length + 1])
            whole = (at + length + begin >= first) & (between[at] == between[at + length])
            pieces.append((at[whole] + length, np.full(int(whole.sum()), length), score[whole]))
        end, length, score = map(np.concatenate, zip(*pieces, strict=True)) if pieces else (np.zeros(0, np.int64),) * 3
        order = np.lexsort((length, end))
        logs = logs[len(logs) - (first - begin) :] + [-np.inf] * (last - first)
        counts = counts[len(counts) - (first - begin) :] + [0] * (last - first)
        for start in starts[np.searchsorted(starts, first) : np.searchsorted(starts, last)].tolist():
            logs[start - begin] = 0.0
        for e, n, s in zip(end[order].tolist(), length[order].tolist(), score[order].tolist(), strict=True):
            value = s + logs[e - n]
            if value > logs[e]:
                logs[e], counts[e] = value, counts[e - n] + 1
        done = slice(np.searchsorted(ends, first), np.searchsorted(ends, last))
        found_logs[done] = [logs[e] for e in (ends[done] - begin).tolist()]
        found_counts[done] = [counts[e] for e in (ends[done] - begin).tolist()]
    return found_counts, found_logs


def count_tokens(docs: DataFrame, scores: Mapping[bytes, float]) -> DataFrame:
    """``doc_id, n_words, n_tokens, log_prob`` for every row of ``docs``, over the whole text.

    ``scores`` has the log probability of each piece and must have all single bytes. A word
    is a run without blanks, with one space before it, as unigram tokenizers see it; it
    counts as many tokens as its likeliest segmentation has pieces. ``log_prob`` adds up the
    natural logarithms. Null and blank texts have no tokens; repeated rows count alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(scores))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in row_slices(batch.column(1), fold=False):
                words, rows, text = split(data, bounds, UNBROKEN), len(bounds) - 1, data.tobytes()
                _, one, of = np.unique(words.hashes, return_index=True, return_inverse=True)
                distinct = [b" " + text[a:b] for a, b in zip(words.start[one].tolist(), words.end[one].tolist(), strict=True)]
                order = sorted(range(len(distinct)), key=distinct.__getitem__)
                counts, logs = np.zeros(len(distinct), np.int64), np.zeros(len(distinct))
                counts[order], logs[order] = segment([distinct[i] for i in order], shared.value)
                columns = {
                    "doc_id": batch.column(0).slice(first, rows),
                    "n_words": pa.array(np.bincount(words.row, minlength=rows)),
                    "n_tokens": pa.array(np.bincount(words.row, counts[of], rows).astype(np.int64)),
                    "log_prob": pa.array(np.bincount(words.row, logs[of], rows).astype(np.float64)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, n_words long, n_tokens long, log_prob double")
