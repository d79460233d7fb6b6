"""The report specification: treasuries, rules, layout, columns, groups, anchors, styles.

The specification is configuration, not data: a few hundred rows at most. It is
loaded once and rebuilt as local relations, so Spark knows its exact size and
chooses the join strategy by it.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from .sources.tables import read_table

SPEC_TABLES = (
    "treasuries",
    "rule_book",
    "report_layout",
    "report_columns",
    "subtotal_groups",
    "subtotal_anchors",
    "row_styles",
)

# Values derived from a specification (row template, flattened terms), shared by
# every ReportSpec with the same content in the same session.
_DERIVED: dict = {}


def local(df: DataFrame) -> DataFrame:
    """A configuration table as a local relation, whose exact size Spark knows when it plans joins."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def _fingerprint(named_rows: dict) -> str:
    h = hashlib.sha256()
    for name in sorted(named_rows):
        schema, rows = named_rows[name]
        h.update(name.encode())
        h.update(schema.json().encode())
        for r in sorted(repr(r) for r in rows):
            h.update(r.encode())
    return h.hexdigest()


@dataclass(frozen=True)
class ReportSpec:
    """The seven specification tables, each a small local DataFrame."""

    treasuries: DataFrame
    rule_book: DataFrame
    layout: DataFrame
    columns: DataFrame
    groups: DataFrame
    anchors: DataFrame
    styles: DataFrame
    column_defs: tuple  # ((column_name, (district, ...)), ...) in column_no order
    fingerprint: str = ""
    derived: dict = field(default_factory=dict, compare=False, repr=False)

    def memo(self, key: str, build):
        """Build a specification-derived value once (templates, flattened terms).

        Specifications with equal content in the same session share the value.
        """
        if key not in self.derived:
            shared = (id(self.treasuries.sparkSession), self.fingerprint, key)
            if self.fingerprint and shared in _DERIVED:
                self.derived[key] = _DERIVED[shared]
            else:
                self.derived[key] = build()
                if self.fingerprint:
                    _DERIVED[shared] = self.derived[key]
        return self.derived[key]

    @staticmethod
    def from_frames(
        treasuries: DataFrame,
        rule_book: DataFrame,
        layout: DataFrame,
        columns: DataFrame,
        groups: DataFrame,
        anchors: DataFrame,
        styles: DataFrame,
    ) -> "ReportSpec":
        named = {
            "treasuries": treasuries,
            "rule_book": rule_book,
            "report_layout": layout,
            "report_columns": columns,
            "subtotal_groups": groups,
            "subtotal_anchors": anchors,
            "row_styles": styles,
        }
        # The small reads are independent; run them as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=len(named)) as pool:
            futures = {k: pool.submit(df.toArrow) for k, df in named.items()}
            collected = {k: f.result() for k, f in futures.items()}
        spark = columns.sparkSession
        tables = {k: spark.createDataFrame(collected[k], named[k].schema) for k in named}
        fingerprint = _fingerprint({k: (named[k].schema, collected[k].to_pylist()) for k in named})
        cols = tables["report_columns"]
        defs = tuple(
            (r["column_name"], tuple(int(d) for d in (r["districts"] or [])))
            for r in sorted(cols.collect(), key=lambda r: (r["column_no"], r["column_name"]))
        )
        return ReportSpec(
            treasuries=tables["treasuries"],
            rule_book=tables["rule_book"],
            layout=tables["report_layout"],
            columns=cols,
            groups=tables["subtotal_groups"],
            anchors=tables["subtotal_anchors"],
            styles=tables["row_styles"],
            column_defs=defs,
            fingerprint=fingerprint,
        )

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "ReportSpec":
        """Read the specification tables from a folder of Parquet tables."""
        t = {name: read_table(spark, folder, name) for name in SPEC_TABLES}
        return ReportSpec.from_frames(
            t["treasuries"],
            t["rule_book"],
            t["report_layout"],
            t["report_columns"],
            t["subtotal_groups"],
            t["subtotal_anchors"],
            t["row_styles"],
        )

    @property
    def district_columns(self) -> tuple:
        """``(column_name, district)`` of every single-district column."""
        return tuple((name, ds[0]) for name, ds in self.column_defs if len(ds) == 1)

    @property
    def districts(self) -> tuple:
        """Every district any report column refers to, in first-seen order."""
        seen: list[int] = []
        for _, ds in self.column_defs:
            for d in ds:
                if d not in seen:
                    seen.append(d)
        return tuple(seen)


def load_treasuries(spark: SparkSession, folder: str) -> DataFrame:
    """Only the treasury table, size-checked, for jobs that need no rules."""
    return local(read_table(spark, folder, "treasuries"))
