"""Audits of postings against the rules: what was matched, missed, doubled or late.

All of them keep the posting-scale work map-side where they can (broadcast
semi and anti joins against the rule terms) and aggregate with partial
aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .postings import with_district
from .rules import join_terms, with_matches

WHOLE = "decimal(38,0)"


def rule_match(postings: DataFrame, treasuries: DataFrame, terms: DataFrame) -> DataFrame:
    """Every (posting row, valid term) pair that matches, many-to-many."""
    p = with_district(postings, treasuries)
    m = join_terms(p, terms)
    return m.select("posting_id", "rule_no", "term_no", "line_code", "report_date", "district", "amount", "coef")


def term_filter(postings: DataFrame, treasuries: DataFrame, terms: DataFrame, rule_no: int, term_no: int) -> DataFrame:
    """Posting rows matching one term; an invalid or absent term selects nothing."""
    one = terms.filter((F.col("rule_no") == rule_no) & (F.col("term_no") == term_no))
    p = with_district(postings, treasuries)
    return join_terms(p, one, "left_semi").select("posting_id", "report_date", "district", "amount")


UNMATCHED_COLUMNS = ["posting_id", "report_date", "treasury", "budget", "section", "chapter", "paragraph", "item", "amount"]


def unmatched_postings(postings: DataFrame, treasuries: DataFrame, terms: DataFrame, layout: DataFrame) -> DataFrame:
    """Posting rows that reach no layout line, with the first reason that applies.

    Reasons: unknown_treasury, no_rule (matches no valid term), no_layout_line
    (every matched term belongs to a line code absent from the layout). Row
    counts are preserved, and the postings are read once.
    """
    lines = layout.select("line_code", F.col("line_code").alias("laid_out")).distinct()
    terms = terms.join(lines, "line_code", "left").withColumn("line_code", F.col("laid_out"))
    tagged = with_matches(with_district(postings.select(*UNMATCHED_COLUMNS), treasuries, "left"), terms)
    reason = (
        F.when(F.col("district").isNull(), "unknown_treasury")
        .when(F.size("matches") == 0, "no_rule")
        .when(F.forall("matches", lambda line: line.isNull()), "no_layout_line")
    )
    return tagged.select(*UNMATCHED_COLUMNS, reason.alias("reason")).filter("reason is not null")


def multi_line_postings(matches: DataFrame) -> DataFrame:
    """Distinct postings whose matches cover two or more line codes."""
    g = matches.groupBy("posting_id").agg(
        F.min("report_date").alias("report_date"),
        F.min("amount").alias("amount"),
        F.array_sort(F.collect_set("line_code")).alias("line_codes"),
    )
    return g.filter(F.size("line_codes") >= 2).select(
        "posting_id", "report_date", "amount", F.size("line_codes").cast("int").alias("line_count"), "line_codes"
    )


def overlapping_term_matches(matches: DataFrame) -> DataFrame:
    """(posting, line) pairs where two or more terms of the line match: the factor it gets."""
    d = matches.select("posting_id", "line_code", "rule_no", "term_no", "coef").distinct()
    g = d.groupBy("posting_id", "line_code").agg(
        F.count(F.lit(1)).cast("int").alias("terms"), F.sum("coef").cast("decimal(18,6)").alias("coef_sum")
    )
    return g.filter(F.col("terms") >= 2)


def rule_term_coverage(terms: DataFrame, sums: DataFrame) -> DataFrame:
    """Every term with the postings and money it caught; terms catching nothing show zeros."""
    caught = sums.groupBy("rule_no", "term_no").agg(
        F.sum("postings").alias("matched_postings"), F.sum("matched").cast(WHOLE).alias("matched_amount")
    )
    t = terms.select("rule_no", "term_no", "line_code", "valid", "coef")
    j = t.join(caught, ["rule_no", "term_no"], "left")
    amount = F.coalesce("matched_amount", F.lit(0).cast(WHOLE))
    return j.select(
        "rule_no",
        "term_no",
        "line_code",
        "valid",
        F.coalesce("matched_postings", F.lit(0)).cast("bigint").alias("matched_postings"),
        amount.alias("matched_amount"),
        (amount * F.col("coef")).cast("decimal(38,6)").alias("weighted"),
    )


def allocation_reconciliation(postings: DataFrame, treasuries: DataFrame, terms: DataFrame) -> DataFrame:
    """Per date and district: rows, posted money, money matching a rule, and the rest, in one pass."""
    cols = ["report_date", "treasury", "budget", "section", "chapter", "paragraph", "item", "amount"]
    known = with_matches(with_district(postings.select(*cols), treasuries), terms)
    amount = F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(20,0)")
    g = known.groupBy("report_date", "district").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(amount).cast(WHOLE).alias("posted"),
        F.sum(F.when(F.size("matches") > 0, amount).otherwise(0)).cast(WHOLE).alias("matched"),
    )
    return g.select("*", (F.col("posted") - F.col("matched")).cast(WHOLE).alias("unmatched"))


def daily_chapter_totals(postings: DataFrame, treasuries: DataFrame) -> DataFrame:
    """Rows and money per date, district (null when unknown), budget and chapter."""
    p = with_district(postings.select("report_date", "treasury", "budget", "chapter", "amount"), treasuries, "left")
    return p.groupBy("report_date", "district", "budget", "chapter").agg(
        F.count(F.lit(1)).alias("postings"), F.sum(F.col("amount").cast("decimal(20,0)")).cast(WHOLE).alias("amount")
    )


def duplicate_posting_report(postings: DataFrame) -> DataFrame:
    """Postings delivered more than once, and the money counted again."""
    g = postings.groupBy("posting_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("report_date").alias("report_date"),
        F.min("treasury").alias("treasury"),
        F.min("amount").alias("amount"),
    )
    g = g.filter(F.col("copies") >= 2)
    return g.select(
        "posting_id",
        "copies",
        "report_date",
        "treasury",
        "amount",
        (F.col("amount").cast(WHOLE) * (F.col("copies") - 1)).cast(WHOLE).alias("extra_amount"),
    )


def late_postings(postings: DataFrame, lag_days: int = 1) -> DataFrame:
    """Report dates that received rows loaded more than ``lag_days`` after the date."""
    late = postings.filter(F.datediff(F.to_date("loaded_at"), F.col("report_date")) > lag_days)
    return late.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.sum(F.col("amount").cast("decimal(20,0)")).cast(WHOLE).alias("late_amount"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def approx_amount_quantiles(postings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of amounts per budget and chapter.

    ``percentile_approx`` merges mergeable sketches, so a hot chapter is
    combined map-side; with accuracy 10,000 the rank error is at most n/10,000.
    """
    p = postings.filter(F.col("amount").isNotNull())
    g = p.groupBy("budget", "chapter").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select(
        "budget",
        "chapter",
        "n",
        F.col("q")[0].cast("bigint").alias("q50"),
        F.col("q")[1].cast("bigint").alias("q90"),
        F.col("q")[2].cast("bigint").alias("q99"),
    )


def unmatched_code_heavy_hitters(unmatched: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (budget, chapter, paragraph) codes carrying most unallocated money.

    Weights are exact sums of absolute amounts (partial aggregation per code),
    and the top ``k`` is a bounded ordered take.
    """
    u = unmatched.filter(F.col("reason") == "no_rule")
    g = u.groupBy("budget", "chapter", "paragraph").agg(
        F.coalesce(F.sum(F.abs(F.col("amount").cast("decimal(20,0)"))), F.lit(0)).cast(WHOLE).alias("weight")
    )
    return g.orderBy(F.col("weight").desc(), "budget", "chapter", "paragraph").limit(k)


def ledger_statement_reconciliation(ledger: DataFrame, decoded: DataFrame) -> DataFrame:
    """Compare loader postings with postings decoded from statement files, per date, treasury and budget.

    Both sides are aggregated first (partial aggregation, then a join of two
    small aggregates), so no posting-level join is needed. Gaps are
    statement minus ledger; a side with no rows counts as zero.
    """
    keys = ["report_date", "treasury", "budget"]
    money = F.coalesce(F.sum(F.col("amount").cast("decimal(20,0)")), F.lit(0)).cast(WHOLE)
    left = ledger.groupBy(*keys).agg(F.count(F.lit(1)).alias("ledger_rows"), money.alias("ledger_amount"))
    right = decoded.groupBy(*keys).agg(F.count(F.lit(1)).alias("statement_rows"), money.alias("statement_amount"))
    j = left.join(right, keys, "full")
    zero_rows, zero_amt = F.lit(0).cast("bigint"), F.lit(0).cast(WHOLE)
    out = j.select(
        *keys,
        F.coalesce("ledger_rows", zero_rows).alias("ledger_rows"),
        F.coalesce("ledger_amount", zero_amt).alias("ledger_amount"),
        F.coalesce("statement_rows", zero_rows).alias("statement_rows"),
        F.coalesce("statement_amount", zero_amt).alias("statement_amount"),
    )
    return out.select(
        "*",
        (F.col("statement_rows") - F.col("ledger_rows")).alias("row_gap"),
        (F.col("statement_amount") - F.col("ledger_amount")).cast(WHOLE).alias("amount_gap"),
    )


def ledger_row_differences(ledger: DataFrame, decoded: DataFrame) -> DataFrame:
    """The single postings that the loader's ledger and the statement files don't hold equally often.

    A posting is told by its file and all its fields. ``decoded`` names the file in
    ``file_name``. Both sides go into one count, so repeats on either side show, and an altered
    record gives one row for each side. Sections and items of blanks alone count as null.
    """
    fields = ["report_date", "treasury", "budget", "section", "chapter", "paragraph", "item", "amount"]

    def side(df: DataFrame, name: str, in_ledger: int) -> DataFrame:
        blank = lambda c: F.when(F.trim(c) != "", F.col(c)).alias(c)
        columns = [blank(c) if c in ("section", "item") else F.col(c) for c in fields]
        return df.select(F.col(name).alias("source_file"), *columns, F.lit(in_ledger).alias("in_ledger"))

    both = side(ledger, "source_file", 1).unionByName(side(decoded, "file_name", 0))
    counts = both.groupBy("source_file", *fields).agg(
        F.sum("in_ledger").alias("ledger_rows"), F.sum(1 - F.col("in_ledger")).alias("file_rows")
    )
    return counts.filter("ledger_rows <> file_rows")


CLASSIFICATION = ("budget", "chapter", "paragraph", "item")


def classification_rollup(postings: DataFrame, treasuries: DataFrame) -> DataFrame:
    """Monthly revenue per district over the budget classification, with subtotals at every level.

    ``level`` says how many of the codes a row is for: 0 for everything, 4 for a single item.
    Postings are summed once, at the lowest level, and the subtotals are made from those sums.
    """
    month = F.trunc("report_date", "month").alias("month")
    rows = with_district(postings, treasuries, "left").groupBy(month, "district", *CLASSIFICATION)
    lowest = rows.agg(F.count("*").alias("n"), F.sum(F.col("amount").cast("decimal(20,0)")).alias("sum"))
    key = ["month", "district"]
    levels = [[*key, *CLASSIFICATION[:n]] for n in range(len(CLASSIFICATION) + 1)]
    sums = lowest.groupingSets(levels, *key, *CLASSIFICATION).agg(
        (len(CLASSIFICATION) - sum(F.grouping(c).cast("int") for c in CLASSIFICATION)).alias("level"),
        F.sum("n").alias("postings"),
        F.coalesce(F.sum("sum"), F.lit(0)).cast(WHOLE).alias("amount"),
    )
    return sums.select(*key, "level", *CLASSIFICATION, "postings", "amount")
