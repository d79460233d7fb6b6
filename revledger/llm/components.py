"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revledger.session import stored

#: Keys among which the links of one node are dealt out.
SALTS = 32


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node that is not the smallest of its component.

    ``links`` has the columns ``a`` and ``b``. Each round hangs the neighbours of every
    node under the smallest one, first the larger neighbours and then the smaller ones,
    until every component is a star around its smallest node. That takes a logarithmic
    number of rounds, and no round makes more links than it was given.

    A third of all nodes can hang under one. Its links are dealt out under SALTS keys, and
    what they look up is repeated for each. That table has only the nodes whose links
    move, so the centre of a finished star is not in it.
    """
    links = _known(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.union(links.select("b", "a"))
        between = both.groupBy("a").agg(F.min("b").alias("root"), F.max("b").alias("last")).where("root < a and last > a")
        moved = _looked_up(both.where("b > a"), between, "left")
        links = moved.select(F.col("b").alias("a"), F.coalesce("root", "a").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("root"), F.max("b").alias("last"))
        smaller = _looked_up(links, least.where("root < last"), "inner").where("b > root")
        links = _known(smaller.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least.select("a", "root")))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _looked_up(links: DataFrame, roots: DataFrame, how: str) -> DataFrame:
    """The links ``a, b`` with the ``root`` of their node ``a``."""
    salted = roots.select("a", "root", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return links.withColumn("salt", F.pmod(F.hash("b"), F.lit(SALTS))).join(salted, ["a", "salt"], how)


def _known(links: DataFrame) -> DataFrame:
    return stored(links.where("a > b").distinct(), "links")


def _state(links: DataFrame) -> tuple:
    """A digest of the set of links; equal before and after a round once nothing changes."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())
