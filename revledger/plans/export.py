"""Report documents: one XML and one HTML document per report date.

Documents are assembled in Spark: each report row becomes a fragment, and the
fragments of a date are ordered and joined in one aggregation (a report has a
specification-sized number of rows, so a date's fragments are small). Files are
written by executors with Arrow's filesystem layer, so the output folder may be
local, HDFS or object storage; a retried task rewrites the same file names.
"""

from __future__ import annotations

import sys

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import dates
from ..functions.money import group_digits, to_major_units
from ..session import ship_with_tasks
from ..spec import ReportSpec

XML_DECLARATION = '<?xml version="1.0" encoding="windows-1251"?>\n'


@F.pandas_udf(T.BinaryType())
def encode_windows_1251(xml: pd.Series) -> pd.Series:
    """XML text to windows-1251 bytes; characters outside it become character references."""
    return xml.map(lambda s: None if s is None else (XML_DECLARATION + s).encode("cp1251", errors="xmlcharrefreplace"))


def xml_documents(kopecks: DataFrame, spec: ReportSpec) -> DataFrame:
    """Per date: ``YYYY/bankMMDD.xml`` holding the main block in unrounded kopecks.

    Root ``bank``; ``bank_date`` as YYYYMMDD; ``data`` with one ``line`` per
    main-block row in position order: ``name`` and ``raj<district>`` cells.
    """
    ship_with_tasks(sys.modules[__name__])
    main = kopecks.filter(F.col("block") == "main")
    cells = [F.col(name).alias(f"raj{d}") for name, d in spec.district_columns]
    lines = main.select("report_date", "position", F.struct(F.col("label").alias("name"), *cells).alias("line"))
    per_date = lines.groupBy("report_date").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "line"))), lambda x: x["line"]).alias("lines")
    )
    doc = F.struct(
        dates.compact(F.col("report_date")).alias("bank_date"),
        F.struct(F.col("lines").alias("line")).alias("data"),
    )
    xml = F.to_xml(doc, {"rowTag": "bank"})
    return per_date.select(
        "report_date",
        dates.document_name(F.col("report_date"), "xml").alias("file_name"),
        encode_windows_1251(xml).alias("content"),
    )


def html_escape(c: Column) -> Column:
    """Escape text for HTML element content and attribute values."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(ent))
    return out


def _row_html(spec: ReportSpec, with_class: bool) -> Column:
    cells = [F.concat(F.lit("<td>"), group_digits(F.col(name), " "), F.lit("</td>")) for name, _ in spec.column_defs]
    open_tr = F.lit("<tr>")
    if with_class:
        open_tr = F.when(
            F.col("styles") != "", F.concat(F.lit('<tr class="'), html_escape(F.col("styles")), F.lit('">'))
        ).otherwise(F.lit("<tr>"))
    return F.concat(open_tr, F.lit("<td>"), html_escape(F.col("label")), F.lit("</td>"), *cells, F.lit("</tr>"))


def _joined(rows: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(rows), lambda x: x["html"]), "\n")


def html_documents(report: DataFrame, contributions: DataFrame, spec: ReportSpec, as_of=None) -> DataFrame:
    """Per date: ``YYYY/bankMMDD.html``, the styled report page with footer and contribution line.

    ``report`` is the rounded report, ``contributions`` has (report_date,
    amount in kopecks); the contribution line appears only for a non-null,
    non-zero amount. ``as_of`` defaults to the current date.
    """
    a = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    frag = report.select(
        "report_date",
        "block",
        F.struct("position", F.when(F.col("block") == "main", _row_html(spec, True)).otherwise(_row_html(spec, False)).alias("html")).alias("row"),
    )
    per_date = frag.groupBy("report_date").agg(
        F.collect_list(F.when(F.col("block") == "main", F.col("row"))).alias("main_rows"),
        F.collect_list(F.when(F.col("block") == "footer", F.col("row"))).alias("footer_rows"),
    )
    per_date = per_date.join(contributions.select("report_date", F.col("amount").alias("contribution")), "report_date", "left")
    header = "<tr><th>Line</th>" + "".join(f"<th>{name}</th>" for name, _ in spec.column_defs) + "</tr>"
    contribution = F.when(
        F.col("contribution").isNotNull() & (F.col("contribution") != 0),
        F.concat(
            F.lit('<p class="contribution">Social contribution: '),
            group_digits(to_major_units(F.col("contribution")), " "),
            F.lit("</p>\n"),
        ),
    ).otherwise(F.lit(""))
    d = F.col("report_date")
    page = F.concat(
        F.lit('<!DOCTYPE html>\n<html>\n<head><meta charset="utf-8"><title>Revenue report '),
        dates.bank_label(d),
        F.lit('</title></head>\n<body>\n<p class="dates">As of '),
        dates.bank_label(a),
        F.lit(" for "),
        dates.bank_label(d),
        F.lit('</p>\n<table class="report">\n' + header + "\n"),
        _joined(F.col("main_rows")),
        F.lit('\n</table>\n<table class="footer">\n'),
        _joined(F.col("footer_rows")),
        F.lit("\n</table>\n"),
        contribution,
        F.lit("</body>\n</html>\n"),
    )
    return per_date.select("report_date", dates.document_name(d, "html").alias("file_name"), page.alias("content"))


def _write_batches(root: str):
    def write(batches):
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root)
        written = {"file_name": [], "bytes": []}
        for batch in batches:
            names = batch.column("file_name").to_pylist()
            contents = batch.column("content").to_pylist()
            for name, content in zip(names, contents):
                data = content.encode("utf-8") if isinstance(content, str) else bytes(content)
                path = f"{base.rstrip('/')}/{name}"
                filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(path) as out:
                    out.write(data)
                written["file_name"].append(name)
                written["bytes"].append(len(data))
        yield pa.RecordBatch.from_pydict(written, schema=pa.schema([("file_name", pa.string()), ("bytes", pa.int64())]))

    return write


def write_documents(docs: DataFrame, root: str) -> DataFrame:
    """Write each ``content`` to ``root/file_name`` on the executors; returns what was written.

    ``root`` must be an absolute path or a filesystem URI visible to every executor.
    """
    ship_with_tasks(sys.modules[__name__])
    manifest = docs.select("file_name", "content").mapInArrow(_write_batches(root), "file_name string, bytes bigint")
    return manifest
