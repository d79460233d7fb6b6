"""A ledger store in which lookups by date, by treasury and by chapter each read few files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Levels at which each column is halved.
LEVELS = 8
LOOKUPS = ("report_date", "treasury", "chapter")


def share_ranks(rows: DataFrame, column: str) -> DataFrame:
    """``<column>, <column>_rank``: for every value, the share of rows with a smaller one, in 2 ** LEVELS parts.

    Equal shares rather than equal ranges keep files even when one treasury has many rows.
    Null comes first.
    """
    counts = rows.groupBy(column).count()
    order = Window.orderBy(F.col(column).asc_nulls_first())
    before = F.coalesce(F.sum("count").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("count").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return counts.select(F.col(column).alias("value"), F.floor(before * (1 << LEVELS) / total).cast("int").alias(f"{column}_rank"))


def interleaved(ranks: list[Column]) -> Column:
    """A place on the curve that halves each rank in turn: their bits, from the highest on, one after the other."""
    bits = [F.shiftleft(F.shiftright(r, level).bitwiseAND(1), level * len(ranks) + i) for level in range(LEVELS) for i, r in enumerate(ranks)]
    return reduce(Column.bitwiseOR, bits)


def write_clustered(rows: DataFrame, path: str, files: int = 64, columns: tuple[str, ...] = LOOKUPS) -> None:
    """Write all rows to at least so many files of about equal size, each with a small range of every column.

    The rows follow a space-filling curve through the columns, which is cut into files. A
    place on it with very many rows is cut further, so it does not fill one file alone. The
    ranges stand in the files' own statistics, by which Spark leaves out what a lookup
    doesn't need. Choose ``files`` so that each gets some 100 MB or more.
    """
    placed = rows.select(F.struct("*").alias("row"))
    for column in columns:
        ranks = share_ranks(rows, column)
        placed = placed.join(ranks, F.col(f"row.{column}").eqNullSafe(F.col("value"))).drop("value")
    place = interleaved([F.col(f"{c}_rank") for c in columns]).alias("place")
    # The hash only spreads equal places. A few files more make up for uneven samples.
    placed = placed.select("row", place, F.xxhash64("row").alias("spread"))
    dealt = placed.repartitionByRange(files + files // 4, "place", "spread").sortWithinPartitions("place")
    dealt.select("row.*").write.parquet(path)
