"""Packing tokenised documents into training sequences without changing their order."""

from __future__ import annotations

import base64
import json
import re
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a byte-level BPE vocabulary of this kind splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What Unicode calls white space, and how long a run of it is for searching with SPLIT, which takes a deep stack.
BLANK = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_BLANKS = 10_000
SENTENCE_ENDS = tuple(b".!?\n"[i : i + 1] for i in range(4))
END = b"\0\0\0\0"
#: Tokens that are cut into sequences together.
RUN = 1 << 20
#: Between sentence ends, cuts are considered at one word end in so many tokens.
GRAIN = 16
#: What a cut costs, in tokens of padding: none after a document, little after a sentence.
AFTER_SENTENCE, AFTER_WORD, INSIDE_WORD = 1, 4, 32


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with a base64 token and its id on every line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_special(path: str) -> dict[str, int]:
    """The special tokens of a tokenizer's JSON file and their ids."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class Encoder:
    """Token ids as little-endian 32-bit numbers.

    A special token that stands in a text gets its own id, as it does from the tokenizer itself.
    """

    def __init__(self, ranks: Mapping[bytes, int], special: Mapping[str, int]):
        self.special = dict(special)
        self.encoding = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=dict(ranks), special_tokens=self.special)
        self.blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=dict(ranks), special_tokens={})
        size = max([*ranks.values(), *special.values()]) + 1
        self.ends_sentence, self.starts_word = np.zeros(size, bool), np.zeros(size, bool)
        self.ends_sentence[[i for token, i in ranks.items() if token.endswith(SENTENCE_ENDS)]] = True
        self.starts_word[[i for token, i in ranks.items() if token[:1].isspace()]] = True

    def ids(self, text: str) -> bytes:
        """The ids of any text.

        A long run of blanks is one part of the text for itself. Its last blank belongs to
        what follows, unless that is a special token or nothing.
        """
        ids, at = [], 0
        for run in re.finditer(f"{BLANK}{{{LONG_BLANKS},}}", text) if len(text) >= LONG_BLANKS else ():
            alone = run.end() == len(text) or text.startswith(tuple(self.special), run.end())
            end = run.end() - (not alone)
            ids.append(self.encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"))
            ids.append(self.blanks.encode_to_numpy(text[run.start() : end]))
            at = end
        ids.append(self.encoding.encode_to_numpy(text[at:], allowed_special="all"))
        return b"".join(part.astype("<u4", copy=False).tobytes() for part in ids)

    def document(self, text: str) -> bytes:
        """The ids of a whole text and the end mark."""
        return self.ids(text) + END

    def cuts(self, ids: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Places where a stream of ids may be cut, from 0 on, and what each cut costs.

        ``ends`` has the places after documents, the last of them after the stream. Where
        words and sentences are very long, there are cuts inside.
        """
        cost = np.full(len(ids) + 1, -1, np.int8)
        cost[length // 2 :: length // 2] = INSIDE_WORD
        words = np.flatnonzero(self.starts_word[ids])
        cost[words[np.diff(words // GRAIN, prepend=-1) > 0]] = AFTER_WORD
        cost[1:][self.ends_sentence[ids]] = AFTER_SENTENCE
        cost[ends] = cost[0] = 0
        at = np.flatnonzero(cost >= 0)
        return at, cost[at]


def best_cuts(at: list[int], cost: list[int], length: int, last: bool) -> list[int]:
    """Cuts among the positions ``at`` (from 0, rising) with the least padding and cut costs.

    A sequence from i to j is padded with ``length - (at[j] - at[i])`` tokens, so the best i
    is the one with the least ``total[i] + at[i]`` within reach. The queue keeps the
    positions that can still become that, in order, and its head is the answer. Unless
    this is the last run, what follows the last full sequence is left for the next.
    """
    total, back = [0] * len(at), [0] * len(at)
    queue = deque([(at[0], at[0], 0)])
    for j in range(1, len(at)):
        here = at[j]
        while queue[0][1] < here - length:
            queue.popleft()
        least, _, back[j] = queue[0]
        total[j] = least + length - here + cost[j]
        value = total[j] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, j))
    j = len(at) - 1
    if not last:
        j = min((j for j in range(len(at)) if at[j] >= at[-1] - length), key=lambda j: (total[j] - at[j], -j))
    cuts = [j]
    while j:
        j = back[j]
        cuts.append(j)
    return [at[j] for j in reversed(cuts)]


@dataclass
class Run:
    """Documents that wait to be cut, as one stream of ids."""

    ids: list[bytes] = field(default_factory=list)
    names: list[int | None] = field(default_factory=list)
    begins: list[int] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)
    tokens: int = 0

    def add(self, name: int | None, ids: bytes) -> None:
        self.ids.append(ids)
        self.names.append(name)
        self.begins.append(self.tokens)
        self.sizes.append(len(ids) // 4)
        self.tokens += len(ids) // 4

    def cut(self, encoder: Encoder, length: int, first: int, last: bool) -> tuple[pa.RecordBatch, int, Run]:
        """The finished pieces, the next free sequence number, and the run of what is left."""
        begins, stream = np.array(self.begins), b"".join(self.ids)
        at, cost = encoder.cuts(np.frombuffer(stream, "<u4"), begins + self.sizes, length)
        cuts = np.array(best_cuts(at.tolist(), cost.tolist(), length, last))
        done = int(cuts[-1])
        starts = np.union1d(cuts[:-1], begins[(begins >= 0) & (begins < done)])
        doc = np.searchsorted(begins, starts, "right") - 1
        sequence = np.searchsorted(cuts, starts, "right") - 1
        offsets = np.append(starts, done) * 4
        ids = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(stream[: 4 * done])]
        )
        columns = {
            "doc_id": pa.array([self.names[d] for d in doc], pa.int64()),
            "start": pa.array(starts - begins[doc]),
            "ids": ids,
            "doc_tokens": pa.array(np.array(self.sizes)[doc]),
            "sequence_id": pa.array(first + sequence),
            "offset": pa.array(starts - cuts[sequence]),
        }
        left = Run()
        if done < self.tokens:
            keep = int(np.searchsorted(begins, done, "right")) - 1
            left.names, left.sizes = self.names[keep:], self.sizes[keep:]
            left.begins = [b - done for b in self.begins[keep:]]
            left.ids, left.tokens = [stream[4 * done :]], self.tokens - done
        return pa.RecordBatch.from_pydict(columns), first + len(cuts) - 1, left


PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(docs: DataFrame, ranks: Mapping[bytes, int], special: Mapping[str, int], length: int = 1024) -> DataFrame:
    """Pieces of documents that fill sequences of at most ``length`` tokens, in the order of ``docs``.

    A document is its text's ids, then id 0. Each row is a run of one document's ids in one
    sequence: ``start`` counts the document's ids before it, ``ids`` has them as little-endian
    unsigned 32-bit numbers, ``doc_tokens`` is the whole document's number, and ``offset`` is
    the place in the sequence. Every id is in exactly one piece, and sequences have no gaps.

    Cuts fall after documents or sentences where that costs little padding. Each partition
    is packed by itself and only its last sequence may be far from full. A null text counts
    as empty, which leaves the id 0 alone; repeated rows are packed like any others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks, special))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, waiting = shared.value, Run()
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                waiting.add(name, encoder.document(text.as_py() or ""))
                if waiting.tokens >= RUN:
                    pieces, sequence, waiting = waiting.cut(encoder, length, sequence, last=False)
                    yield pieces
        if waiting.tokens:
            yield waiting.cut(encoder, length, sequence, last=True)[0]

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)
