"""Allocation of postings to report lines.

The posting-scale work is one map-side pass: broadcast joins to treasuries and
rule terms, then a partial aggregate by date, district and term. Everything
after that works on dates x terms x districts, which does not grow with the
number of postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import KOPECKS
from .postings import with_district
from .rules import join_terms

AMOUNT_SUM = "decimal(38,0)"


def term_sums(postings: DataFrame, treasuries: DataFrame, terms: DataFrame) -> DataFrame:
    """Matched amounts per date, district and term.

    Columns: report_date, district, rule_no, term_no, line_code, coef,
    matched (sum of amounts as a decimal, null when all were null) and
    postings (matched row count). The aggregate is partial on the map side,
    so a hot treasury or code is combined before the shuffle.
    """
    p = with_district(
        postings.select("report_date", "treasury", "budget", "section", "chapter", "paragraph", "item", "amount"),
        treasuries,
    )
    m = join_terms(p, terms)
    return m.groupBy("report_date", "district", "rule_no", "term_no", "line_code", "coef").agg(
        F.sum(F.col("amount").cast("decimal(20,0)")).cast(AMOUNT_SUM).alias("matched"),
        F.count(F.lit(1)).alias("postings"),
    )


def report_dates(postings: DataFrame) -> DataFrame:
    """Distinct report dates of every posting, matched or not (a one-column scan)."""
    return postings.select("report_date").distinct()


def weighted_term_sum(sums: DataFrame) -> DataFrame:
    """``coef x sum(amount)`` per date, term and district; a group of null amounts gives 0."""
    return sums.select(
        "report_date",
        "rule_no",
        "term_no",
        "line_code",
        "district",
        (F.coalesce(F.col("matched"), F.lit(0)).cast("decimal(38,0)") * F.col("coef")).cast(KOPECKS).alias("amount"),
    )


def line_totals(weighted: DataFrame) -> DataFrame:
    """Sum of a line's weighted terms per date and district; overlapping terms add."""
    return weighted.groupBy("report_date", "line_code", "district").agg(
        F.sum("amount").cast(KOPECKS).alias("amount")
    )


def district_cells(df: DataFrame, keys: list[str], districts, amount: str = "amount", prefix: str = "k") -> DataFrame:
    """Pivot ``amount`` by district into one column ``<prefix><district>`` each.

    Districts outside ``districts`` are dropped; cells with nothing are null.
    The values are given explicitly, so no discovery job runs.
    """
    aggs = [
        F.sum(F.when(F.col("district") == F.lit(d), F.col(amount))).cast(KOPECKS).alias(f"{prefix}{d}")
        for d in districts
    ]
    return df.groupBy(*keys).agg(*aggs)
