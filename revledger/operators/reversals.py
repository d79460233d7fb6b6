"""Pairing reversals on clearing accounts with the postings that they cancel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCOUNT = ["treasury", "budget", "section", "chapter", "paragraph", "item"]


def match_reversals(postings: DataFrame) -> DataFrame:
    """One row per reversal (a negative posting) with the posting it cancels, if any.

    In the order of date and ``posting_id``, a reversal cancels the latest earlier posting of
    the same account and opposite amount that is not cancelled yet, as a closing bracket
    closes the latest open one. So a pair is found by depth: postings go one level up,
    reversals one down, and at every level the two alternate. A reversal cancels what comes
    just before it at its level, or nothing if it comes first.

    A common fee can make up much of the table. Depths and neighbours are therefore worked
    out within each day, and days are connected through their sums and last postings.
    Repeated rows of one ``posting_id`` count once. Null and zero amounts take no part.
    """
    once = postings.dropDuplicates(["posting_id"]).filter("amount <> 0")
    size = F.abs(F.col("amount").cast("decimal(20,0)"))
    up = F.when(F.col("amount") > 0, 1).otherwise(-1).alias("up")
    p = once.select("posting_id", "report_date", "amount", F.struct(*ACCOUNT, size.alias("size")).alias("account"), up)

    day = ["account", "report_date"]
    days = p.groupBy(*day).agg(F.sum("up").alias("rise"))
    earlier = Window.partitionBy("account").orderBy("report_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*day, F.coalesce(F.sum("rise").over(earlier), F.lit(0)).alias("base"))
    so_far = Window.partitionBy(*day).orderBy("posting_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    depth = F.col("base") + F.sum("up").over(so_far) + F.when(F.col("up") < 0, 1).otherwise(0)
    p = p.join(days, day).withColumn("depth", depth)

    level = [*day, "depth"]
    this = F.struct("up", "posting_id", "report_date")
    last = p.groupBy(*level).agg(F.max_by(this, "posting_id").alias("last"))
    # Days without a posting at this level have no row, so the row before is the last one there was.
    last = last.withColumn("carried", F.lag("last").over(Window.partitionBy("account", "depth").orderBy("report_date")))
    p = p.withColumn("before", F.lag(this).over(Window.partitionBy(*level).orderBy("posting_id")))
    p = p.filter("up < 0").join(last.select(*level, "carried"), level)
    before = F.coalesce("before", "carried")
    p = p.withColumn("cancelled", F.when(before["up"] > 0, before))
    return p.select(
        F.col("posting_id").alias("reversal_id"),
        "report_date",
        "account.treasury",
        "amount",
        F.col("cancelled.posting_id").alias("cancelled_id"),
        F.datediff("report_date", "cancelled.report_date").alias("days_open"),
    )
