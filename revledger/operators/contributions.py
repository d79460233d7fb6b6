"""Social-contribution totals from archives, counting configured treasuries only.

An archive is dated by the ``year=YYYY`` and ``day=MMDD`` folders of its path.
A member counts when the last three characters of its name are a configured
treasury code (exact text).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.archives import archive_entries, member_flags, member_records

WHOLE = "decimal(38,0)"


def _codes(treasuries: DataFrame) -> DataFrame:
    return treasuries.select("treasury", F.col("district").cast("int").alias("district"))


def kept_members(entries: DataFrame, treasuries: DataFrame) -> DataFrame:
    """Members whose name ends in a configured treasury code, with that code."""
    m = entries.filter(F.col("member_name").isNotNull()).withColumn("treasury", F.substring("member_name", -3, 3))
    return m.join(_codes(treasuries), "treasury")


def archive_member_filter(archives: DataFrame, treasuries: DataFrame) -> DataFrame:
    return kept_members(archive_entries(archives), treasuries).select("archive_id", "member_name", "treasury")


def contribution_total(archives: DataFrame, treasuries: DataFrame) -> DataFrame:
    """Per date with a kept member: record count and amount (null amounts add nothing).

    Each member's records are counted and summed inside its row, so a date
    whose kept members hold no records still has its row (0 records). A total
    that no long holds is null, and stops no other date.
    """
    kept = kept_members(archive_entries(archives), treasuries)
    m = kept.select("report_date", member_records(F.col("data")).alias("m"))
    return m.groupBy("report_date").agg(
        F.sum("m.records").cast("bigint").alias("records"), F.sum("m.amount").try_cast("bigint").alias("amount")
    )


def contribution_by_treasury(archives: DataFrame, treasuries: DataFrame) -> DataFrame:
    """Per date and treasury: district, records and amount."""
    kept = kept_members(archive_entries(archives), treasuries)
    r = kept.select("report_date", "treasury", "district", member_records(F.col("data")).alias("m")).filter("m.records > 0")
    return r.groupBy("report_date", "treasury", "district").agg(
        F.sum("m.records").alias("records"), F.sum("m.amount").cast(WHOLE).alias("amount")
    )


def daily_totals(entries: DataFrame, treasuries: DataFrame) -> DataFrame:
    """Per date: the day's contribution total from archive entries (see :func:`contribution_totals`).

    Each member's records are summed inside its row, so one aggregation over
    entries gives both the readability of the day's archives and the total.
    Works the same on a stream of archives.
    """
    codes = _codes(treasuries).select("treasury", F.lit(True).alias("known"))
    e = entries.withColumn("treasury", F.substring("member_name", -3, 3)).join(codes, "treasury", "left")
    counted = F.when(F.col("member_name").isNotNull() & F.col("known").isNotNull(), F.coalesce(member_records(F.col("data"))["amount"], F.lit(0)))
    g = e.groupBy("report_date").agg(
        F.max(F.col("readable").cast("int")).alias("any_readable"), F.sum(counted).alias("amount")
    )
    return g.select(
        "report_date",
        F.when(F.col("any_readable") == 1, F.coalesce(F.col("amount"), F.lit(0))).try_cast("bigint").alias("amount"),
    )


def contribution_totals(archives: DataFrame, treasuries: DataFrame) -> DataFrame:
    """One row per archive date: the day's contribution total.

    0 when a readable archive has no counted member or they sum to zero; null
    when no archive of the date is a readable ZIP, or when the total fits no long.
    """
    return daily_totals(archive_entries(archives), treasuries)


def contribution_archive_validation(archives: DataFrame, treasuries: DataFrame) -> DataFrame:
    """Problems that silently change or remove a day's contribution total.

    Archives are unzipped once. What is found in each member is gathered per archive
    without the members' bytes, and the findings are exploded from there.
    """
    codes = _codes(treasuries).select("treasury", F.lit(True).alias("known"))
    entries = archive_entries(archives).withColumn("treasury", F.substring("member_name", -3, 3)).join(codes, "treasury", "left")
    d = F.col("data")
    member = F.struct("member_name", F.coalesce("known", F.lit(False)).alias("known"), member_flags(d).alias("flags"))
    seen = entries.select(
        "archive_id",
        "readable",
        F.when(F.col("member_name").isNotNull(), member).alias("member"),
        F.when(F.col("known"), F.coalesce(member_records(d)["amount"], F.lit(0))).alias("amount"),
    )
    per = seen.groupBy("archive_id").agg(
        F.max("readable").alias("readable"), F.collect_set("member").alias("members"), F.sum("amount").alias("total"), F.count("amount").alias("kept")
    )

    def finding(problem: str, condition, name=F.lit("")):
        return F.when(condition, F.struct(F.lit(problem).alias("problem"), name.alias("member_name")))

    kept_names = F.filter("members", lambda m: m["known"])["member_name"]
    of_members = F.flatten(
        F.transform(
            "members",
            lambda m: F.array(
                finding("unknown_member", ~F.array_contains(kept_names, m["member_name"]), m["member_name"]),
                finding("empty_member", m["flags"]["empty"], m["member_name"]),
                finding("truncated_member", m["flags"]["truncated"], m["member_name"]),
            ),
        )
    )
    of_archive = F.array(
        finding("not_zip", ~F.col("readable")),
        finding("no_known_member", F.col("readable") & (F.col("kept") == 0)),
        finding("zero_total", (F.col("kept") > 0) & (F.col("total") == 0)),
    )
    findings = F.array_distinct(F.filter(F.concat(of_archive, of_members), lambda f: f.isNotNull()))
    return per.select("archive_id", F.explode(findings).alias("f")).select("archive_id", "f.problem", "f.member_name")
