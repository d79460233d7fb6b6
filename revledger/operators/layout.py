"""Report layout: line order, subtotal placement, positions and styles.

These operators work on the specification. A report has the same rows on
every date, so the row template (positions, labels, styles, and which lines
feed which row) is computed once from the specification and then filled with
each date's amounts by :func:`fill_rows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.money import KOPECKS
from ..spec import ReportSpec, local
from .allocation import district_cells


def layout_order(layout: DataFrame) -> DataFrame:
    """Lines sorted by ``line_no`` (ties by ``line_code``) get a 0-based ``line_index`` per block."""
    w = Window.partitionBy("block").orderBy("line_no", "line_code")
    return layout.select(
        "block", "line_code", "label", "line_no", (F.row_number().over(w) - 1).cast("int").alias("line_index")
    )


def ordered_layout(spec: ReportSpec) -> DataFrame:
    """The layout with line indexes, computed once per specification."""
    return spec.memo("ordered_layout", lambda: local(layout_order(spec.layout)))


def main_lines(spec: ReportSpec) -> DataFrame:
    return ordered_layout(spec).filter(F.col("block") == "main")


def anchored_subtotals(spec: ReportSpec) -> DataFrame:
    """Anchors naming a group, with ``after_index`` within the main lines.

    Columns: group_id, label, sort_index (= after_index), sort_sub (= anchor_no).
    """
    last = main_lines(spec).agg(F.max("line_index").alias("last_index"))
    a = spec.anchors.join(spec.groups.select("group_id", "label"), "group_id")
    a = a.join(last, (F.col("after_index") >= 0) & (F.col("after_index") <= F.col("last_index")))
    return a.select(
        "group_id",
        "label",
        F.col("after_index").cast("int").alias("sort_index"),
        F.col("anchor_no").cast("int").alias("sort_sub"),
    )


def main_rows(spec: ReportSpec) -> DataFrame:
    """Main lines and anchored subtotals with their sort keys and 1-based ``position``.

    A subtotal follows the line whose index is its anchor; subtotals on one
    anchor follow configuration order (``anchor_no``).
    """
    lines = main_lines(spec).select(
        F.col("line_index").alias("sort_index"),
        F.lit(0).cast("int").alias("sort_sub"),
        F.lit("line").alias("row_kind"),
        F.col("line_code").alias("row_id"),
        "label",
    )
    subs = anchored_subtotals(spec).select(
        "sort_index", "sort_sub", F.lit("subtotal").alias("row_kind"), F.col("group_id").alias("row_id"), "label"
    )
    rows = lines.unionByName(subs).withColumn("block", F.lit("main"))
    w = Window.partitionBy("block").orderBy(
        "sort_index", F.when(F.col("row_kind") == "line", 0).otherwise(1), "sort_sub", "row_id"
    )
    return rows.withColumn("position", F.row_number().over(w).cast("int"))


def style_tags(spec: ReportSpec) -> DataFrame:
    """``position -> styles``: names of styles listing ``position - 2``, by ``style_no``, space-joined."""
    s = spec.styles.select("style", "style_no", F.explode(F.array_distinct("offsets")).alias("offset"))
    s = s.select("style", "style_no", (F.col("offset") + 2).cast("int").alias("position"))
    return s.groupBy("position").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_set(F.struct("style_no", "style"))), lambda x: x["style"]), " "
        ).alias("styles")
    )


def footer_rows(spec: ReportSpec) -> DataFrame:
    f = ordered_layout(spec).filter(F.col("block") == "footer")
    return f.select(
        "block",
        (F.col("line_index") + 1).cast("int").alias("position"),
        F.col("line_index").alias("sort_index"),
        F.lit(0).cast("int").alias("sort_sub"),
        F.lit("line").alias("row_kind"),
        F.col("line_code").alias("row_id"),
        "label",
    )


def report_rows(spec: ReportSpec) -> DataFrame:
    """The row template of every report: main rows with styles, then footer rows without.

    Columns: block, position, sort_index, sort_sub, row_kind, row_id, label, styles.
    """
    main = main_rows(spec).join(style_tags(spec), "position", "left")
    main = main.withColumn("styles", F.coalesce("styles", F.lit("")))
    foot = footer_rows(spec).withColumn("styles", F.lit(""))
    cols = ["block", "position", "sort_index", "sort_sub", "row_kind", "row_id", "label", "styles"]
    return main.select(*cols).unionByName(foot.select(*cols))


def group_members(spec: ReportSpec) -> DataFrame:
    """``group_id -> line_code`` for every main line whose ``line_no`` the group lists.

    A number listed twice counts once; numbers without a line add nothing.
    """
    nums = spec.groups.select("group_id", F.explode(F.array_distinct("lines")).alias("line_no"))
    lines = main_lines(spec).select("line_no", "line_code")
    return nums.join(lines, "line_no").select("group_id", "line_code")


def row_members(spec: ReportSpec, rows: DataFrame) -> DataFrame:
    """``(block, position) -> line_code``: the lines whose totals make up each template row."""
    lines = rows.filter(F.col("row_kind") == "line").select("block", "position", F.col("row_id").alias("line_code"))
    subs = rows.filter(F.col("row_kind") == "subtotal").select("block", "position", F.col("row_id").alias("group_id"))
    subs = subs.join(group_members(spec), "group_id").select("block", "position", "line_code")
    return lines.unionByName(subs)


def template_literal(rows: DataFrame, keys: list[str]) -> list:
    """The template keys as an array literal; the template is specification-sized."""
    fields = {f.name: f.dataType for f in rows.schema.fields}
    data = rows.select(*keys).collect()
    structs = [F.struct(*[F.lit(r[k]).cast(fields[k]).alias(k) for k in keys]) for r in data]
    return structs


def fill_rows(
    spine: DataFrame,
    rows: DataFrame,
    members: DataFrame,
    keys: list[str],
    totals: DataFrame,
    districts,
) -> DataFrame:
    """Every template row on every date, with per-district sums of its member lines.

    ``spine`` holds the report dates, ``rows`` the template (keys plus static
    attributes), ``members`` maps template keys to the line codes feeding them,
    and ``totals`` holds line totals (report_date, line_code, district, amount).
    Cells are ``k<district>``, exact kopecks, 0 where nothing matched.

    The zero rows come from exploding the template per date and are summed in
    the same aggregation as the amounts, so there is no join back to a grid.
    """
    structs = template_literal(rows, keys)
    key_types = {f.name: f.dataType for f in rows.schema.fields}
    contrib = totals.join(members, "line_code").select(
        "report_date", *keys, F.col("district").cast("int").alias("district"), F.col("amount").cast(KOPECKS)
    )
    if structs:
        grid = spine.select("report_date", F.explode(F.array(*structs)).alias("r")).select(
            "report_date",
            *[F.col(f"r.{k}").alias(k) for k in keys],
            F.lit(None).cast(T.IntegerType()).alias("district"),
            F.lit(None).cast(KOPECKS).alias("amount"),
        )
    else:
        grid = spine.select(
            "report_date",
            *[F.lit(None).cast(key_types[k]).alias(k) for k in keys],
            F.lit(None).cast(T.IntegerType()).alias("district"),
            F.lit(None).cast(KOPECKS).alias("amount"),
        ).limit(0)
    cells = district_cells(contrib.unionByName(grid), ["report_date", *keys], districts)
    cells = cells.select(
        "report_date", *keys, *[F.coalesce(F.col(f"k{d}"), F.lit(0).cast(KOPECKS)).alias(f"k{d}") for d in districts]
    )
    return cells.join(rows, keys)
