"""Interleaving sources to target weights with a proportionally fair schedule."""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping
from fractions import Fraction
from math import gcd, lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows numbered together. A source of more rows is numbered in several parts at once.
PART_ROWS = 10_000
#: The most slots that are planned. The schedule repeats after them, however long the corpus is.
PERIOD = 100_000
#: Parts among which sources share the schedule if no weights are given.
SHARES = 1_000


def whole_weights(weights: Mapping[str, float | str | Fraction]) -> dict[str, int]:
    """The same weights as whole numbers without a common factor.

    Whole numbers, fractions and decimals of up to six places stay exact. Where that takes
    more than PERIOD parts, the weights are rounded to PERIOD parts, at least one each. That
    moves a source by about one block in a run of PERIOD blocks.
    """
    exact = {s: Fraction(w).limit_denominator(1_000_000) or Fraction(w) for s, w in weights.items()}
    if not all(w > 0 for w in exact.values()):
        raise ValueError("weights must be above zero")
    parts = lcm(*[w.denominator for w in exact.values()])
    whole = {s: int(w * parts) for s, w in exact.items()}
    if sum(whole.values()) // gcd(*whole.values()) > PERIOD:
        total = sum(exact.values())
        whole = {s: max(1, round(w / total * PERIOD)) for s, w in exact.items()}
    common = gcd(*whole.values())
    return {s: w // common for s, w in whole.items()}


def schedule(weights: Mapping[str, int]) -> dict[str, list[int]]:
    """The slots of every source in one period, which has as many slots as the weights add up to.

    Block j of a source with the share w of all weights may start at slot floor(j / w) and
    must be done by slot ceil((j + 1) / w). Every slot takes the released block whose
    deadline is earliest. So at any slot, each source has had its exact share, less than one
    block more or less. At the end of a period all are at their exact share, so the next one
    is the same again.
    """
    period = sum(weights.values())
    taken: dict[str, list[int]] = {s: [] for s in weights}
    coming = [(0, s) for s in sorted(weights)]
    ready: list[tuple[int, str]] = []
    for slot in range(period):
        while coming and coming[0][0] <= slot:
            source = heapq.heappop(coming)[1]
            heapq.heappush(ready, (-(-(len(taken[source]) + 1) * period // weights[source]), source))
        source = heapq.heappop(ready)[1]
        taken[source].append(slot)
        if len(taken[source]) < weights[source]:
            heapq.heappush(coming, (len(taken[source]) * period // weights[source], source))
    return taken


def source_of() -> Column:
    """A document's source; null counts as the empty name."""
    return F.coalesce(F.col("source").cast("string"), F.lit(""))


def mix(
    docs: DataFrame, weights: Mapping[str, float | str | Fraction] | None = None, block_chars: int = 100_000, temperature: float = 0.7
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, source, block, slot, place``.

    Read in the order of ``slot`` and then ``place``, the documents are interleaved so that
    every source keeps to its weight, less than one block more or less. A block is the
    documents that begin within ``block_chars`` characters of their source, which is in
    shuffled order. No document is dropped or repeated: once a source has run out, its slots
    stay empty and the others go on in their order.

    ``weights`` maps sources to positive numbers; a source that it lacks gets the smallest
    of them. Without it, a source weighs its characters to the power ``temperature``, which
    lifts the small ones, as a whole number of SHARES parts, at least one. Null sources count as the source with the empty name, null texts
    as empty. Repeated rows take places of their own.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"),
        source_of().alias("source"),
        F.coalesce(F.char_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("chars"),
    )
    sizes = {r.source: r for r in rows.groupBy("source").agg(F.count("*").alias("n"), F.sum("chars").alias("chars")).collect()}
    if weights is None:
        lifted = {s: max(1, r.chars) ** temperature for s, r in sizes.items()}
        weights = {s: max(1, round(SHARES * w / sum(lifted.values()))) for s, w in lifted.items()}
    else:
        weights = {s: weights.get(s, min(weights.values())) for s in sizes}
    whole = whole_weights(weights) if sizes else {}
    names = sorted(whole)
    taken = schedule(whole)
    one = docs.sparkSession.createDataFrame([(i, taken[s]) for i, s in enumerate(names)], "of long, slots array<long>")
    slots = one.select("of", F.posexplode("slots").alias("turn", "at"))
    number = F.from_json(F.lit(json.dumps({s: i for i, s in enumerate(names)})), "map<string, long>")[F.col("source")]
    parts = F.from_json(F.lit(json.dumps({s: -(-r.n // PART_ROWS) for s, r in sizes.items()})), "map<string, long>")

    dealt = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), parts[F.col("source")]))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("source", "part").agg(F.sum("chars").alias("chars")).select(
        "source", "part", F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("source", "part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", "chars")
    within = within.rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("place", F.coalesce(F.sum("chars").over(within), F.lit(0))).join(starts, ["source", "part"])
    placed = placed.withColumn("place", F.col("place") + F.col("start"))
    placed = placed.withColumn("block", F.floor(F.col("place") / block_chars)).withColumn("of", number)
    # Every period holds as many blocks of a source as its weight, in the same slots.
    turns = F.from_json(F.lit(json.dumps({s: whole[s] for s in names})), "map<string, long>")[F.col("source")]
    placed = placed.withColumn("turn", F.pmod("block", turns)).withColumn("round", F.floor(F.col("block") / turns))
    slot = (F.col("round") * sum(whole.values()) + F.col("at")).alias("slot")
    return placed.join(slots, ["of", "turn"]).select("doc_id", "source", "block", slot, "place")
