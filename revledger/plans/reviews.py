"""Reports for reviewing a run: what reruns, repeats and rule changes do to the totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import folder_of
from ..functions.money import KOPECKS, to_major_units
from ..operators.postings import with_district
from ..operators.rules import flatten_rules, join_terms
from ..operators.selection import batch_report_date, taken_files, with_selection
from ..sources import dbf
from ..spec import ReportSpec
from . import ingest
from . import report as rp

CELLS = ["d14", "d29", "west", "d36", "d41", "d52", "total"]
WHOLE = "decimal(20,0)"


def report_changes(stored: DataFrame) -> DataFrame:
    """What each stored report version changed against the date's version before it.

    Every version's rows go into one aggregation twice: as themselves, and negated as the
    base of the version that followed. Rows whose cells all cancel out are unchanged.
    """
    runs = stored.select("report_date", "run_id").distinct()
    order = Window.partitionBy("report_date").orderBy("run_id")
    pairs = runs.withColumn("previous_run_id", F.lag("run_id").over(order)).filter("previous_run_id is not null")
    keys = ["report_date", "run_id", "previous_run_id", "block", "row_kind", "row_id"]
    cells = [F.coalesce(c, F.lit(0)).alias(c) for c in CELLS]
    later = stored.join(pairs, ["report_date", "run_id"]).select(*keys, *cells, F.lit(True).alias("later"))
    base = stored.withColumnRenamed("run_id", "previous_run_id").join(pairs, ["report_date", "previous_run_id"])
    both = later.unionByName(base.select(*keys, *cells, F.lit(False).alias("later")))
    signed = [F.sum(F.when(F.col("later"), F.col(c)).otherwise(-F.col(c))).alias(c) for c in CELLS]
    found = both.groupBy(*keys).agg(
        *signed,
        F.sum(F.when(~F.col("later"), F.col("total")).otherwise(0)).alias("old_total"),
        F.sum(F.when(F.col("later"), F.col("total")).otherwise(0)).alias("new_total"),
        F.bool_or("later").alias("now"),
        F.bool_or(~F.col("later")).alias("before"),
    )
    change = F.when(~F.col("before"), "added").when(~F.col("now"), "removed").otherwise("changed")
    differs = F.exists(F.array(*CELLS), lambda x: x != 0)
    return found.filter((change != "changed") | differs).select(*keys, change.alias("change"), *CELLS, "old_total", "new_total")


def rule_change_preview(postings: DataFrame, treasuries: DataFrame, rule_book: DataFrame, proposal: DataFrame) -> DataFrame:
    """Line totals that a proposed rule book would change, per date, line and district.

    The terms of both books are matched in one pass over the postings.
    """
    current = flatten_rules(rule_book)
    terms = current.withColumn("term_no", F.lit(0)).unionByName(flatten_rules(proposal).withColumn("term_no", F.lit(1)))
    columns = ["report_date", "treasury", "budget", "section", "chapter", "paragraph", "item", "amount"]
    matched = join_terms(with_district(postings.select(*columns), treasuries), terms)
    sums = matched.groupBy("report_date", "line_code", "district", "term_no", "coef").agg(F.sum(F.col("amount").cast(WHOLE)).alias("sum"))
    weighted = (F.coalesce("sum", F.lit(0)).cast("decimal(28,0)") * F.col("coef")).cast(KOPECKS)

    def total(book: int):
        return F.sum(F.when(F.col("term_no") == book, weighted).otherwise(0)).cast(KOPECKS)

    both = sums.groupBy("report_date", "line_code", "district").agg(total(0).alias("current_amount"), total(1).alias("proposed_amount"))
    difference = (F.col("proposed_amount") - F.col("current_amount")).cast(KOPECKS)
    return both.withColumn("difference", difference).filter("difference <> 0")


def with_coefs(rule_book: DataFrame, changes: dict[str, str]) -> DataFrame:
    """The rule book with coefficients replaced, compared as decimals of six places."""

    def changed(term):
        coef = term["coef"]
        for old, new in changes.items():
            coef = F.when(term["coef"].cast("decimal(9,6)") == F.lit(old).cast("decimal(9,6)"), float(new)).otherwise(coef)
        return term.withField("coef", coef)

    return rule_book.withColumn("terms", F.transform("terms", changed))


def double_counted_revenue(files: DataFrame, treasuries: DataFrame, rule_book: DataFrame) -> DataFrame:
    """How much of each line total comes from statements delivered more than once.

    Of files with equal names and bytes, the one modified first counts once and the others
    are repeats. Files are compared by digest, so no file body is shuffled.
    """
    taken = taken_files(files, treasuries).select("file_id", "file_name", "modified", F.length("content").alias("size"), F.sha2("content", 256).alias("digest"))
    same = ["file_name", "size", "digest"]
    originals = taken.groupBy(*same).agg(F.min(F.struct("modified", "file_id")).alias("original"))
    repeats = taken.join(originals, same).filter(F.col("file_id") != F.col("original.file_id"))
    repeats = repeats.select("file_id", F.lit(True).alias("repeated"))
    postings = ingest.statement_postings(files, treasuries).join(repeats, "file_id", "left")
    matched = join_terms(postings, flatten_rules(rule_book))
    amount = F.col("amount").cast(WHOLE)
    sums = matched.groupBy("report_date", "line_code", "district", "coef").agg(
        F.sum(amount).alias("all"), F.sum(F.when(F.col("repeated"), amount)).alias("again"), F.count("repeated").alias("rows")
    )

    def weighted(name: str):
        return F.sum((F.coalesce(name, F.lit(0)).cast("decimal(28,0)") * F.col("coef")).cast(KOPECKS)).cast(KOPECKS)

    totals = sums.groupBy("report_date", "line_code", "district").agg(
        weighted("all").alias("amount"), weighted("again").alias("repeated_amount"), F.sum("rows").alias("rows")
    )
    corrected = (F.col("amount") - F.col("repeated_amount")).cast(KOPECKS).alias("corrected_amount")
    return totals.filter("rows > 0").select("report_date", "line_code", "district", "amount", "repeated_amount", corrected)


def monthly_revenue_report(postings: DataFrame, spec: ReportSpec) -> DataFrame:
    """Every report row and column by month, with the year to date and the same months a year before."""
    names = [name for name, _ in spec.column_defs]
    row = ["block", "position", "row_kind", "row_id", "label"]
    daily = rp.report_kopecks(postings, spec).withColumn("month", F.trunc("report_date", "month").cast("date"))
    monthly = daily.groupBy("month", *row).agg(*[F.sum(n).cast(KOPECKS).alias(n) for n in names])
    monthly = monthly.unpivot(["month", *row], names, "column_name", "amount")
    # A year's amounts so far, by months since year 0; the year before lies 12 to 23 months back.
    number = F.year("month") * 12 + F.month("month") - 1
    cell = Window.partitionBy("block", "position", "column_name").orderBy("n")
    past = F.collect_list(F.struct("n", "amount")).over(cell.rangeBetween(-23, 0))
    seen = monthly.withColumn("n", number).withColumn("past", past)

    def total(first, last):
        part = F.filter("past", lambda p: (p["n"] >= first) & (p["n"] <= last))["amount"]
        return F.when(F.size(part) > 0, F.aggregate(part, F.lit(0).cast(KOPECKS), lambda a, x: (a + x).cast(KOPECKS)))

    january = F.col("n") - F.month("month") + 1
    return seen.select(
        "month",
        *row,
        "column_name",
        to_major_units(F.col("amount")).alias("month_amount"),
        to_major_units(total(january, F.col("n"))).alias("year_amount"),
        to_major_units(total(january - 12, F.col("n") - 12)).alias("last_year_amount"),
    )


def merged_folder_report(files: DataFrame, spec: ReportSpec) -> DataFrame:
    """One report for each landing folder, over all its selected statements whatever their own dates.

    The folder and its date stand in for the report date, so all folders are
    reported in one pass and stay apart.
    """
    merged = F.struct("folder", "report_date")
    folders = batch_report_date(files, spec.treasuries).select("folder", merged.alias("report_date"))
    usable = with_selection(files, spec.treasuries).filter("selected and configured")
    usable = usable.drop("report_date").withColumn("folder", folder_of(F.col("path")))
    records = dbf.dbf_records(usable, keep=["folder", "treasury", "budget"])
    postings = records.select("folder", "treasury", "budget", *dbf.posting_fields(F.col("record"))).filter("amount is not null")
    report = rp.revenue_report(postings.join(folders, "folder"), spec, folders.select("report_date"))
    return report.select("report_date.folder", "report_date.report_date", *report.columns[1:])
