"""The district revenue report, from postings to ordered, subtotalled, rounded rows.

Plan shape: one scan of the postings with broadcast joins to treasuries and
rule terms and a partial aggregate per date, district and term (the only
exchange of posting-scale input). Line totals, the zero-filled grid, the
subtotals and the footer all derive from that aggregate, which is small.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import KOPECKS, to_major_units
from ..operators import allocation, layout
from ..operators.rules import flatten_rules
from ..spec import ReportSpec, local

REPORT_KEY = ["report_date", "block", "position"]


@dataclass(frozen=True)
class Allocation:
    """The shared posting-scale aggregate and what derives from it."""

    sums: DataFrame
    spine: DataFrame
    weighted: DataFrame
    totals: DataFrame


def allocate(postings: DataFrame, spec: ReportSpec, dates: DataFrame | None = None) -> Allocation:
    """Match postings to every valid term and total them per date, district and line.

    ``dates`` (a ``report_date`` column) overrides the report dates, which
    otherwise are the dates of all postings.
    """
    terms = spec.memo("terms", lambda: local(flatten_rules(spec.rule_book)))
    sums = allocation.term_sums(postings, spec.treasuries, terms)
    weighted = allocation.weighted_term_sum(sums)
    return Allocation(
        sums=sums,
        spine=dates if dates is not None else allocation.report_dates(postings),
        weighted=weighted,
        totals=allocation.line_totals(weighted),
    )


def column_value(spec: ReportSpec, districts: tuple) -> Column:
    """A report column from unrounded district cells ``k<district>``."""
    if not districts:
        return F.lit(0).cast(KOPECKS)
    return reduce(lambda a, b: a + b, [F.col(f"k{d}") for d in districts]).cast(KOPECKS)


def kopeck_columns(spec: ReportSpec) -> list[Column]:
    return [column_value(spec, ds).alias(name) for name, ds in spec.column_defs]


def district_columns(spec: ReportSpec) -> list[Column]:
    return [F.col(f"k{d}").cast(KOPECKS).alias(name) for name, d in spec.district_columns]


def report_template(spec: ReportSpec):
    """The report's row template and its member lines, built once per specification."""

    def build():
        rows = local(layout.report_rows(spec))
        members = local(layout.row_members(spec, rows))
        return rows, members

    return spec.memo("report_template", build)


def report_grid(alloc: Allocation, spec: ReportSpec) -> DataFrame:
    """Every template row on every date, with ``k<district>`` cells in exact kopecks."""
    rows, members = report_template(spec)
    return layout.fill_rows(alloc.spine, rows, members, ["block", "position"], alloc.totals, spec.districts)


def report_kopecks(postings: DataFrame, spec: ReportSpec) -> DataFrame:
    """The whole report before rounding: main lines, anchored subtotals, footer lines."""
    g = report_grid(allocate(postings, spec), spec)
    return g.select(*REPORT_KEY, "row_kind", "row_id", "label", *kopeck_columns(spec))


def round_report(kopecks: DataFrame, spec: ReportSpec) -> DataFrame:
    """Each cell to whole units, half-even, on its own; group columns round their unrounded sum."""
    return kopecks.select(
        *REPORT_KEY,
        "row_kind",
        "row_id",
        "label",
        *[to_major_units(F.col(name)).alias(name) for name, _ in spec.column_defs],
        "styles",
    )


def revenue_report(postings: DataFrame, spec: ReportSpec, dates: DataFrame | None = None) -> DataFrame:
    """Each date's ordered, subtotalled, rounded district report, main and footer blocks."""
    return report_from_allocation(allocate(postings, spec, dates), spec)


def report_from_allocation(alloc: Allocation, spec: ReportSpec) -> DataFrame:
    """The rounded report from report dates and line totals."""
    g = report_grid(alloc, spec)
    k = g.select(*REPORT_KEY, "row_kind", "row_id", "label", *kopeck_columns(spec), "styles")
    return round_report(k, spec)


def kopecks_from_allocation(alloc: Allocation, spec: ReportSpec) -> DataFrame:
    """The unrounded report (with styles) from report dates and line totals."""
    g = report_grid(alloc, spec)
    return g.select(*REPORT_KEY, "row_kind", "row_id", "label", *kopeck_columns(spec), "styles")


def footer_report(postings: DataFrame, spec: ReportSpec) -> DataFrame:
    """Footer lines per date: district totals in kopecks, zero-filled, by ``line_no``."""
    alloc = allocate(postings, spec)
    rows = layout.footer_rows(spec)
    members = rows.select("block", "position", F.col("row_id").alias("line_code"))
    g = layout.fill_rows(alloc.spine, rows, members, ["block", "position"], alloc.totals, spec.districts)
    return g.select("report_date", "position", F.col("row_id").alias("line_code"), "label", *district_columns(spec))


def district_pivot(postings: DataFrame, spec: ReportSpec) -> DataFrame:
    """Line totals with one column per reported district; dates and lines without any are absent."""
    totals = allocate(postings, spec).totals
    shown = [d for _, d in spec.district_columns]
    t = totals.filter(F.col("district").isin(shown))
    cells = allocation.district_cells(t, ["report_date", "line_code"], shown)
    return cells.select("report_date", "line_code", *district_columns(spec))


def layout_zero_fill(postings: DataFrame, spec: ReportSpec) -> DataFrame:
    """Every main line on every report date, zeros where nothing matched."""
    alloc = allocate(postings, spec)
    rows = layout.main_lines(spec).select("line_code", "label", "line_no")
    members = rows.select(F.col("line_code").alias("row_code"), F.col("line_code")).distinct()
    rows = rows.withColumnRenamed("line_code", "row_code")
    g = layout.fill_rows(alloc.spine, rows, members, ["row_code"], alloc.totals, spec.districts)
    return g.select(
        "report_date", F.col("row_code").alias("line_code"), "label", "line_no", *district_columns(spec)
    )


def derived_columns(postings: DataFrame, spec: ReportSpec) -> DataFrame:
    """Main lines with every report column, group columns summed from unrounded cells."""
    alloc = allocate(postings, spec)
    rows = layout.main_lines(spec).select(F.col("line_code").alias("row_code")).distinct()
    members = rows.select("row_code", F.col("row_code").alias("line_code"))
    g = layout.fill_rows(alloc.spine, rows, members, ["row_code"], alloc.totals, spec.districts)
    return g.select("report_date", F.col("row_code").alias("line_code"), *kopeck_columns(spec))


def group_subtotals(postings: DataFrame, spec: ReportSpec) -> DataFrame:
    """Every subtotal group on every date, anchored or not: sums of its distinct member lines."""
    alloc = allocate(postings, spec)
    rows = spec.groups.select("group_id", "label")
    members = layout.group_members(spec)
    g = layout.fill_rows(alloc.spine, rows, members, ["group_id"], alloc.totals, spec.districts)
    return g.select("report_date", "group_id", "label", *district_columns(spec))


def interleave_subtotals(postings: DataFrame, spec: ReportSpec) -> DataFrame:
    """Main lines and anchored subtotals per date with their sort keys and cells."""
    g = report_grid(allocate(postings, spec), spec).filter(F.col("block") == "main")
    return g.select("report_date", "sort_index", "sort_sub", "row_kind", "row_id", *district_columns(spec))


def report_positions(postings: DataFrame, spec: ReportSpec) -> DataFrame:
    """Main-block rows numbered from 1 per date in (sort_index, sort_sub) order."""
    rows, _ = report_template(spec)
    rows = rows.filter(F.col("block") == "main").select("position", "row_kind", "row_id")
    return _per_date(allocation.report_dates(postings), rows)


def row_style_tags(postings: DataFrame, spec: ReportSpec) -> DataFrame:
    """The display styles of every main-block row per date."""
    rows, _ = report_template(spec)
    rows = rows.filter(F.col("block") == "main").select("position", "styles")
    return _per_date(allocation.report_dates(postings), rows)


def _per_date(spine: DataFrame, rows: DataFrame) -> DataFrame:
    """Attach every row of a specification-sized template to each date."""
    structs = layout.template_literal(rows, rows.columns)
    if not structs:
        return spine.select("report_date", *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema]).limit(0)
    out = spine.select("report_date", F.explode(F.array(*structs)).alias("r"))
    return out.select("report_date", *[F.col(f"r.{c}").alias(c) for c in rows.columns])


def footer_code_filter(postings: DataFrame, spec: ReportSpec) -> DataFrame:
    """Line totals whose code is a footer line."""
    footer = spec.layout.filter(F.col("block") == "footer").select("line_code").distinct()
    return allocate(postings, spec).totals.join(footer, "line_code", "left_semi").select(
        "report_date", "line_code", "district", "amount"
    )


def round_half_even(postings: DataFrame, spec: ReportSpec) -> DataFrame:
    """Every cell of the main lines, one row per column: exact kopecks and shown whole units."""
    d = derived_columns(postings, spec)
    cells = F.array(
        *[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("kopecks")) for name, _ in spec.column_defs]
    )
    out = d.select("report_date", "line_code", F.explode(cells).alias("c"))
    return out.select(
        "report_date",
        "line_code",
        "c.column_name",
        F.col("c.kopecks").cast(KOPECKS).alias("kopecks"),
        to_major_units(F.col("c.kopecks")).alias("shown"),
    )


def group_digits(postings: DataFrame, spec: ReportSpec, mark: str | None = " ", grouping: bool = True) -> DataFrame:
    """Shown amounts as display text with a thousands mark."""
    from ..functions.money import group_digits as digits

    r = round_half_even(postings, spec)
    return r.select("report_date", "line_code", "column_name", "shown", digits(F.col("shown"), mark, grouping).alias("text"))


def rounding_gap_audit(report: DataFrame, spec: ReportSpec) -> DataFrame:
    """Rows where a shown group column differs from the sum of its shown district cells."""
    single = {d: name for name, d in spec.district_columns}
    pieces = []
    for name, ds in spec.column_defs:
        if len(ds) < 2:
            continue
        parts = [F.col(single[d]) for d in ds if d in single]
        parts_sum = reduce(lambda a, b: a + b, parts) if parts else F.lit(0)
        pieces.append(
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("shown"), parts_sum.cast("bigint").alias("parts_sum"))
        )
    if not pieces:
        return report.select(
            *REPORT_KEY,
            F.lit("").alias("column_name"),
            F.lit(0).cast("bigint").alias("shown"),
            F.lit(0).cast("bigint").alias("parts_sum"),
            F.lit(0).cast("bigint").alias("gap"),
        ).limit(0)
    x = report.select(*REPORT_KEY, F.explode(F.array(*pieces)).alias("c"))
    x = x.select(*REPORT_KEY, "c.column_name", "c.shown", "c.parts_sum")
    x = x.withColumn("gap", (F.col("shown") - F.col("parts_sum")).cast("bigint"))
    return x.filter(F.col("gap") != 0)


def report_date_labels(postings: DataFrame, as_of=None) -> DataFrame:
    """Date labels and output names of every report date.

    ``as_of`` (a date or ``YYYY-MM-DD`` text) is the issue date printed on the
    report; it defaults to the current date.
    """
    from ..functions import dates

    a = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    d = postings.select("report_date").distinct()
    c = F.col("report_date")
    return d.select(
        "report_date",
        dates.bank_label(c).alias("bank_date"),
        dates.bank_label(a).alias("as_of_label"),
        dates.compact(c).alias("compact"),
        dates.document_name(c, "html").alias("html_name"),
        dates.document_name(c, "xml").alias("xml_name"),
        dates.snapshot_name(c).alias("snapshot_name"),
    )
