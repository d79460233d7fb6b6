"""Alerts for treasuries that stop delivering, kept current while files land in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.landing import catalog_columns

#: A treasury's deliveries without a silence between them, as of a batch. Rows without a treasury hold all files.
SPELLS = "treasury string, first timestamp, last timestamp, batch_id long, slot int"
DAY = 24 * 3600 * 1_000_000


def delivery_spells(files: DataFrame, days: int) -> DataFrame:
    """``treasury, first, last``: each treasury's earliest and latest delivery in every stretch of ``days``.

    Two deliveries of one stretch have no silence between them, so the others in it don't
    matter. A null treasury stands for all files together.
    """
    named = files.withColumn("modified", F.col("modified").cast("timestamp"))
    named = named.select("modified", *catalog_columns()).select("modified", F.array("treasury", F.lit(None).cast("string")).alias("of"))
    each = named.select("modified", F.explode(F.array_distinct("of")).alias("treasury"))
    stretch = F.floor(F.unix_micros("modified") / (days * DAY))
    return each.groupBy("treasury", stretch.alias("stretch")).agg(F.min("modified").alias("first"), F.max("modified").alias("last")).drop("stretch")


def joined_spells(spells: DataFrame, days: int) -> DataFrame:
    """The same spells, those that follow each other within ``days`` put together."""
    order = Window.partitionBy("treasury").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("first") - F.unix_micros(before) > days * DAY, F.lit(True))
    number = F.sum(apart.cast("int")).over(order)
    marked = spells.select("treasury", "first", "last", number.alias("spell"))
    return marked.groupBy("treasury", "spell").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("spell")


def start_silence_alerts(files: DataFrame, root: str, checkpoint: str, days: int = 14, available_now: bool = True) -> StreamingQuery:
    """Keep the spells of deliveries under ``root`` current as files land.

    A file that comes late joins the spells around it, or parts a silence. The spells are few,
    so every batch writes them anew, by turns to two slots. The version before the batch
    stays until the next one, and a batch that is run again starts from it.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = delivery_spells(batch, days)
        if batch_id:
            new = new.unionByName(_spells(batch.sparkSession, root, slot=(batch_id - 1) % 2))
        merged = joined_spells(new, days).withColumn("batch_id", F.lit(batch_id).cast("long"))
        merged.coalesce(1).write.mode("overwrite").parquet(f"{root}/spells/slot={batch_id % 2}")

    writer = files.writeStream.foreachBatch(merge).option("checkpointLocation", f"{checkpoint}/silence")
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return writer.trigger(**trigger).start()


def _spells(spark: SparkSession, root: str, slot: int | None = None) -> DataFrame:
    """The spells of one slot, by default the one written last."""
    rows = spark.read.schema(SPELLS).parquet(f"{root}/spells")
    if slot is None:
        slot = rows.agg(F.max_by("slot", "batch_id")).first()[0]
    return rows.filter(F.col("slot") == F.lit(slot)).select("treasury", "first", "last")


def current_silences(spark: SparkSession, root: str, treasuries: DataFrame, days: int = 14) -> DataFrame:
    """One row per silence of a configured treasury; ``resumed_at`` is null while it lasts.

    A silence begins at a delivery that none follows within ``days`` times 24 hours, although
    the latest file of all came after that.
    """
    spells = _spells(spark, root)
    latest = spells.filter("treasury is null").agg(F.max("last")).first()[0]
    resumed = F.lead("first").over(Window.partitionBy("treasury").orderBy("first"))
    own = spells.join(treasuries.select("treasury").distinct(), "treasury")
    own = own.select("treasury", F.col("last").alias("silent_since"), resumed.alias("resumed_at"))
    silent = F.unix_micros(F.lit(latest).cast("timestamp")) - F.unix_micros("silent_since") > days * DAY
    return own.filter(F.col("resumed_at").isNotNull() | silent)
