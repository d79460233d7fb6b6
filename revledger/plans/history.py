"""Reports over time: as they once stood, against the plan, against what is usual, and ahead."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import KOPECKS
from ..operators import allocation
from ..operators.layout import template_literal
from ..spec import ReportSpec
from . import report as rp

#: Report dates before a day that tell what is usual for it. An odd number has one in the middle.
USUAL_DATES = 31
#: Months from which a forecast is made, and how much the same month of other years counts in it.
PAST_MONTHS, SEASON_SHARE = 24, 0.25
#: A sketch of distinct codes has two to the power of so many registers.
SKETCH_BITS = 12


def quarter_starts(first: dt.date = dt.date(2014, 4, 1), last: dt.date = dt.date(2017, 1, 1)) -> list[dt.date]:
    """The first day of each quarter between two dates."""
    return [d for y in range(first.year, last.year + 1) for m in (1, 4, 7, 10) if first <= (d := dt.date(y, m, 1)) <= last]


def report_as_of(postings: DataFrame, spec: ReportSpec, cut_offs: Iterable[dt.date]) -> DataFrame:
    """Every date's report from the postings that were loaded before each cut-off day began.

    A posting belongs to the first cut-off that knows it, so all are matched and summed once,
    whatever the number of cut-offs. The sums then count for that cut-off and all later ones.
    A date has a report from the first cut-off on that knows one of its postings.
    """
    days = sorted(set(cut_offs))
    if not days:
        raise ValueError("no cut-off dates given")
    all_days = F.array(*[F.lit(d).cast("date") for d in days])
    known = F.get(F.filter(all_days, lambda day: F.to_date("loaded_at") < day), F.lit(0))
    first = postings.withColumn("cut_off", known).filter("cut_off is not null")
    alloc = rp.allocate(first.withColumn("report_date", F.struct("cut_off", "report_date")), spec)

    def carried(df: DataFrame) -> DataFrame:
        since = F.filter(all_days, lambda day: day >= F.col("report_date.cut_off"))
        each = F.transform(since, lambda day: F.struct(day.alias("cut_off"), F.col("report_date.report_date").alias("report_date")))
        return df.withColumn("report_date", F.explode(each))

    totals = allocation.line_totals(carried(alloc.totals))
    report = rp.report_from_allocation(rp.Allocation(None, carried(alloc.spine).distinct(), None, totals), spec)
    return report.select("report_date.cut_off", "report_date.report_date", *report.columns[1:])


def monthly_totals(postings: DataFrame, spec: ReportSpec) -> DataFrame:
    """``month, line_code, district, amount``: line totals by calendar month."""
    totals = rp.allocate(postings, spec).totals.withColumn("month", F.trunc("report_date", "month"))
    return totals.groupBy("month", "line_code", "district").agg(F.sum("amount").cast(KOPECKS).alias("amount"))


def plan_fulfilment(postings: DataFrame, spec: ReportSpec, plan: DataFrame) -> DataFrame:
    """Revenue of each month and of the year so far beside the plan that was in force at the month's end.

    Of several approvals for one planned month, the latest up to the reported month's last day
    is in force, then the one with the larger number. One without an amount withdraws the plan.
    """
    months = postings.select(F.trunc("report_date", "month").alias("month")).distinct()
    months = months.select("month", F.year("month").alias("year"))
    key = ["month", "line_code", "district"]

    def so_far(df: DataFrame) -> DataFrame:
        """Rows of a month (``of``) for every reported month of the same year from it on."""
        rows = df.withColumnRenamed("month", "of").withColumn("year", F.year("of"))
        return rows.join(months, "year").filter(F.col("of") <= F.col("month"))

    planned = so_far(plan.withColumn("month", F.trunc("month", "month"))).filter(F.col("approved_on") <= F.last_day("month"))
    in_force = F.max_by("amount", F.struct("approved_on", "plan_no")).alias("plan")
    planned = planned.groupBy(*key, "of").agg(in_force).filter("plan is not null")
    actual = so_far(monthly_totals(postings, spec)).withColumnRenamed("amount", "actual")
    both = planned.unionByName(actual.select(*key, "of", "actual"), allowMissingColumns=True)

    def total(column: str, kind: str, rows: Column | None = None) -> Column:
        amount = F.col(column) if rows is None else F.when(rows, F.col(column))
        return F.coalesce(F.sum(amount), F.lit(0)).cast(kind)

    own = F.col("of") == F.col("month")
    sums = both.groupBy(*key).agg(
        total("plan", "decimal(38,0)", own).alias("month_plan"),
        total("actual", KOPECKS, own).alias("month_actual"),
        total("plan", "decimal(38,0)").alias("year_plan"),
        total("actual", KOPECKS).alias("year_actual"),
    )
    percent = F.col("year_actual").cast("double") * 100 / F.nullif(F.col("year_plan").cast("double"), F.lit(0.0))
    return sums.withColumn("percent", percent)


def filled(totals: DataFrame, spine: DataFrame, by: str) -> DataFrame:
    """``<by>, line_code, amount``: each line's total for every value of the spine, 0 where it has none.

    There are as many lines as the rule book has codes, so they are listed in the plan.
    """
    lines = template_literal(totals.select("line_code").distinct(), ["line_code"])
    zero = F.lit(0).cast(KOPECKS).alias("amount")
    listed = F.explode(F.array(*lines)) if lines else F.explode(F.array().cast("array<struct<line_code: string>>"))
    grid = spine.select(by, listed.alias("line")).select(by, "line.line_code", zero)
    return totals.select(by, "line_code", "amount").unionByName(grid).groupBy(by, "line_code").agg(F.sum("amount").cast(KOPECKS).alias("amount"))


def revenue_outliers(postings: DataFrame, spec: ReportSpec, k: float = 10) -> DataFrame:
    """Days on which a line collected far more or less than on the USUAL_DATES report dates before.

    What is usual is the median, and how far amounts usually lie from it is the median of
    their distances. Both ignore single wrong postings. A day is listed if it lies more than
    ``k`` such distances away. Lines that mostly collect the same are not judged.
    """
    alloc = rp.allocate(postings, spec)
    daily = filled(alloc.totals, alloc.spine, "report_date")
    before = Window.partitionBy("line_code").orderBy("report_date").rowsBetween(-USUAL_DATES, -1)
    middle = lambda amounts: F.get(F.array_sort(amounts), F.lit(USUAL_DATES // 2))
    seen = daily.withColumn("past", F.collect_list("amount").over(before)).filter(F.size("past") == USUAL_DATES)
    seen = seen.withColumn("median", middle(F.col("past")).cast(KOPECKS))
    seen = seen.withColumn("spread", middle(F.transform("past", lambda x: F.abs(x - F.col("median")))).cast(KOPECKS))
    far = F.abs(F.col("amount") - F.col("median")) > F.lit(str(k)).cast("decimal(12,6)") * F.col("spread")
    return seen.filter((F.col("spread") > 0) & far).select("report_date", "line_code", "amount", "median", "spread")


def revenue_forecast(postings: DataFrame, spec: ReportSpec) -> DataFrame:
    """Each line's revenue by month: a forecast for the coming year, and what one a year ago would have said.

    A month's forecast is the median of the line's last PAST_MONTHS months, moved by
    SEASON_SHARE towards the median of the same calendar month in them. Medians keep single
    large payments out. ``actual`` is null for months to come.
    """
    totals = monthly_totals(postings, spec)
    months = postings.agg(F.trunc(F.min("report_date"), "month").alias("first"), F.trunc(F.max("report_date"), "month").alias("last"))
    month = F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")
    by_month = filled(totals, months.filter("last is not null").select(month), "month")
    history = by_month.groupBy("line_code").agg(F.array_sort(F.collect_list(F.struct("month", "amount"))).alias("past"))
    history = history.withColumn("last", F.element_at("past", -1)["month"])
    # Two forecasts of twelve months: one from what was known a year before the last month, and one from all.
    start = F.explode(F.array(F.add_months("last", -12), F.col("last"))).alias("known")
    history = history.select("line_code", "past", "last", start)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("ahead")
    rows = history.select("*", ahead).withColumn("month", F.add_months("known", F.col("ahead")))

    def median(chosen: Column) -> Column:
        amounts = F.array_sort(F.transform(chosen, lambda p: p["amount"].cast("double")))
        low, high = F.get(amounts, F.floor((F.size(amounts) - 1) / 2).cast("int")), F.get(amounts, F.floor(F.size(amounts) / 2).cast("int"))
        return (low + high) / 2

    since = F.add_months("known", -PAST_MONTHS)
    recent = F.filter("past", lambda p: (p["month"] > since) & (p["month"] <= F.col("known")))
    rows = rows.withColumn("recent", recent)
    level = median(F.col("recent"))
    season = median(F.filter("recent", lambda p: F.month(p["month"]) == F.month("month")))
    forecast = F.coalesce(level + SEASON_SHARE * (season - level), level, F.lit(0.0))
    actual = F.get(F.filter("past", lambda p: p["month"] == F.col("month")), F.lit(0))["amount"]
    return rows.select("line_code", "month", actual.cast(KOPECKS).alias("actual"), forecast.alias("forecast"))


def code_sketches(postings: DataFrame) -> DataFrame:
    """``report_date, budget, codes``: a sketch of the distinct classification codes posted on each date.

    A code is section, chapter, paragraph and item together; blank parts count like any other
    value. Sketches have a bounded size and can be merged, so spans need no postings again.
    """
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("section", "chapter", "paragraph", "item")]
    return postings.groupBy("report_date", "budget").agg(F.hll_sketch_agg(F.concat_ws("/", *parts), SKETCH_BITS).alias("codes"))


def distinct_codes(sketches: DataFrame, spans: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """``first_day, last_day, budget, codes``: how many different codes each span of dates saw.

    Both days belong to the span, and spans may overlap. The number is an estimate, off by
    some two percent. A span in which a budget had no postings has no row for it.
    """
    days = [F.struct(F.lit(a).cast("date").alias("first_day"), F.lit(b).cast("date").alias("last_day")) for a, b in sorted(set(spans))]
    if not days:
        raise ValueError("no spans given")
    within = F.filter(F.array(*days), lambda s: F.col("report_date").between(s["first_day"], s["last_day"]))
    each = sketches.select(F.explode(within).alias("span"), "budget", "codes")
    merged = each.groupBy("span", "budget").agg(F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("codes"))
    return merged.select("span.first_day", "span.last_day", "budget", "codes")


def quarters_and_years(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Every calendar quarter and year that has a day between two dates."""
    day, spans = dt.timedelta(days=1), []
    for year in range(first.year, last.year + 1):
        starts = [dt.date(year, m, 1) for m in (1, 4, 7, 10)] + [dt.date(year + 1, 1, 1)]
        spans += [(a, b - day) for a, b in [*zip(starts, starts[1:]), (starts[0], starts[-1])]]
    return [(a, b) for a, b in spans if a <= last and b >= first]
