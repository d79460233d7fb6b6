"""Finding licence notices: exact phrases, and blocks of text that contain most words of a known notice."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.llm.words import ALPHANUMERIC, FOLD, Words, hash_of, row_slices, split

#: Phrases that name a licence by themselves, and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Opening sentences of common licences and notices.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0 you may not use this file except in compliance"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
]
#: Terms of short licences in full, as their authors publish them.
TERMS = [
    (
        "mit-terms",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
        KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
        ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "isc-terms",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
        ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
        USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
        OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    (
        "zlib-terms",
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
        be held liable for any damages arising from the use of this software. Permission is granted to anyone to
        use this software for any purpose, including commercial applications, and to alter it and redistribute it
        freely, subject to the following restrictions: 1. The origin of this software must not be misrepresented;
        you must not claim that you wrote the original software. If you use this software in a product, an
        acknowledgment in the product documentation would be appreciated but is not required. 2. Altered source
        versions must be plainly marked as such, and must not be misrepresented as being the original software.
        3. This notice may not be removed or altered from any source distribution.""",
    ),
    (
        "bsd-terms",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE
        COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED
        TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
        EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
        EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
        SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
        LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
        WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    ),
]
#: A block is a run of so many words, or of a quarter more than a longer template has. Blocks reach across line
#: feeds, because notices are often wrapped.
BLOCK = 64


@dataclass
class Notice:
    """A template's distinct words from the corpus's rarest to its commonest, and how many a block must hold."""

    label: str
    words: np.ndarray
    needed: int
    block: int

    @property
    def spare(self) -> int:
        """How many of the words a block can lack."""
        return len(self.words) - self.needed


def words_of(text: str) -> list[int]:
    """The hashes of a template's words, as in documents."""
    data = FOLD[np.frombuffer(text.encode(), np.uint8)]
    return split(data, np.array([0, len(data)]), ALPHANUMERIC).hashes.tolist()


def notices(docs: DataFrame, threshold: float) -> list[Notice]:
    """The known templates with their words in the order of their frequency in all of ``docs``."""
    templates = [(label, words_of(text)) for label, text in [*NOTICES, *TERMS]]
    known = np.unique(np.array([h for _, words in templates for h in words], np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, data, bounds in row_slices(batch.column(0)):
                hashes = split(data, bounds, ALPHANUMERIC).hashes
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                total += np.bincount(at[known[at] == hashes], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(known)), pa.int32()), pa.array(total)], ["word", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n"))
    often = {int(known[r[0]]): r[1] for r in counted.collect()}
    made = []
    for label, text in templates:
        words = np.array(sorted(set(text), key=lambda h: (often.get(h, 0), h)), np.uint64)
        made.append(Notice(label, words, math.ceil(threshold * len(words)), max(BLOCK, len(text) * 5 // 4)))
    return made


def phrase_places(words: Words, phrase: str) -> np.ndarray:
    """Positions of the words that start the phrase, all its words within one row."""
    parts = [hash_of(w) for w in phrase.split()]
    at = np.flatnonzero(words.hashes[: max(0, len(words.hashes) - len(parts) + 1)] == parts[0])
    for k, part in enumerate(parts[1:], 1):
        at = at[(words.hashes[at + k] == part) & (words.row[at + k] == words.row[at])]
    return at


def held(words: Words, at: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many different words of those at the places ``at`` each block holds.

    Blocks are named by the word that they start at. The result has stretches of blocks with
    one number: their first, the one after their last, and the number. Each word counts once
    for all the blocks that it lies in, wherever they start.
    """
    order = np.argsort(words.hashes[at], kind="stable")
    at = at[order]
    since = np.maximum(at - block + 1, np.searchsorted(words.row, words.row[at]))
    # The first block with this word that has no earlier one of the same word.
    again = words.hashes[at[1:]] == words.hashes[at[:-1]]
    since[1:] = np.maximum(since[1:], np.where(again, at[:-1] + 1, 0))
    edges, place = np.unique(np.concatenate([since, at + 1]), return_inverse=True)
    change = np.bincount(place[: len(at)], minlength=len(edges)) - np.bincount(place[len(at) :], minlength=len(edges))
    return edges[:-1], edges[1:], np.cumsum(change)[:-1]


def notice_places(words: Words, known: list[Notice]) -> Iterator[tuple[int, str, float]]:
    """Row, label and largest contained share for every row with a block that has enough words of a template.

    Length filter: texts with fewer words than a template needs are left out. Prefix filter: a
    block that lacks no more than it can has one of the rarest words, so only the surroundings
    of these are looked at. Positional filter: by their place in the order, the rarer half of
    the words must already be there but for those that can be lacking. Only where they are
    is the commoner half counted.
    """
    if not len(words.hashes):
        return
    every = np.unique(np.concatenate([notice.words for notice in known]))
    near = np.searchsorted(every, words.hashes)
    at = np.flatnonzero(every[np.minimum(near, len(every) - 1)] == words.hashes)
    kind, length = near[at], np.bincount(words.row)[words.row[at]]
    for notice in known:
        rank = np.full(len(every), len(notice.words))
        rank[np.searchsorted(every, notice.words)] = np.arange(len(notice.words))
        ranks = rank[kind]
        own = (ranks < len(notice.words)) & (length >= notice.needed)
        places, ranks = at[own], ranks[own]
        for first in (notice.spare + 1, notice.spare + 1 + notice.needed // 2):
            begin, end, number = held(words, places[ranks < first], notice.block)
            full = number >= first - notice.spare
            begin, end = begin[full], end[full]
            # Words of the blocks that are left: from the start of one to the end of its last word.
            reached = np.searchsorted(begin, places, "right") - 1
            inside = (reached >= 0) & (places < end[reached] + notice.block - 1) if len(begin) else np.zeros(len(places), bool)
            places, ranks = places[inside], ranks[inside]
        begin, _, number = held(words, places, notice.block)
        full = number >= notice.needed
        if full.any():
            rows, first = np.unique(words.row[begin[full]], return_index=True)
            for row, most in zip(rows.tolist(), np.maximum.reduceat(number[full], first).tolist(), strict=True):
                yield row, notice.label, most / len(notice.words)


def scan_licenses(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: where licence phrases stand, and all labels found.

    Words are runs of digits, letters and characters beyond ASCII, A to Z in lower case.
    Columns: ``doc_id, n_words``; ``n_base``, ``first_word`` and ``last_word`` (places of
    ``PHRASES``: their number, and the least and greatest word they start at, from 0);
    ``base_labels``; ``labels``, which adds the ``NOTICES`` and ``TERMS`` of which some block
    contains the ``threshold`` of distinct words; and ``score``, the largest share contained (1 for a
    phrase, 0 if nothing is found). Labels are sorted and joined with commas.

    Null texts count as empty and have no labels; repeated rows are scanned alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(notices(docs, threshold))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, bounds in row_slices(batch.column(1)):
                words, rows = split(data, bounds, ALPHANUMERIC), len(bounds) - 1
                begins = np.searchsorted(words.row, np.arange(rows))
                base: list[set[str]] = [set() for _ in range(rows)]
                places: list[list[int]] = [[] for _ in range(rows)]
                for phrase, label in PHRASES.items():
                    for at in phrase_places(words, phrase).tolist():
                        row = int(words.row[at])
                        base[row].add(label)
                        places[row].append(at - int(begins[row]))
                labels, score = [set(x) for x in base], [float(bool(x)) for x in base]
                for row, label, share in notice_places(words, shared.value):
                    labels[row].add(label)
                    score[row] = max(score[row], share)
                columns = {
                    "doc_id": batch.column(0).slice(start, rows),
                    "n_words": pa.array(np.bincount(words.row, minlength=rows)),
                    "n_base": pa.array(map(len, places), pa.int64()),
                    "first_word": pa.array([min(p, default=None) for p in places], pa.int64()),
                    "last_word": pa.array([max(p, default=None) for p in places], pa.int64()),
                    "base_labels": pa.array([",".join(sorted(x)) for x in base], pa.string()),
                    "labels": pa.array([",".join(sorted(x)) for x in labels], pa.string()),
                    "score": pa.array(score),
                }
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, schema)
