"""A small hand-worked specification and postings, built by the tests.

Three districts (83, 87, 18) with group columns ``north`` (83 + 87) and
``total``; eleven terms covering every filter shape, an overlap, a 25/75
split and a negative coefficient; twelve postings dated 2015-05-13.
"""

from __future__ import annotations

import datetime as dt

TREASURIES = [("022", 83, None, "Office A"), ("025", 87, False, "Office B"), ("097", 18, True, "Office C & <D>")]
TREASURY_SCHEMA = "treasury string, district int, consolidated boolean, office_name string"

COLUMNS = [(1, "d83", [83]), (2, "d87", [87]), (3, "north", [83, 87]), (4, "d18", [18]), (5, "total", [83, 87, 18])]
COLUMN_SCHEMA = "column_no int, column_name string, districts array<int>"


def term(budget, chapter, section=None, paragraph=None, item=None, district=None, coef=None):
    return (budget, section, chapter, paragraph, item, district, coef)


RULES = [
    (1, "L10", [term(0, "1101", section=3, coef=0.25), term(0, "1101", paragraph="08")]),
    (2, "L11", [term(0, "1101", paragraph="08")]),
    (3, "L20", [term(0, "1102", section=1, paragraph="01"), term(0, "1102", section=1, paragraph="04", item="01", coef=-1.0), term(0, "1102", section=3, coef=0.90)]),
    (4, "L30", [term(0, "1101", section=3, coef=0.75)]),
    (5, "L40", [term(1, "1801", section=4, paragraph="01", district=83), term(1, "1801", section=1, paragraph="01", district=18)]),
    (6, "L50", [term(1, "1805")]),
    (7, "F10", [term(0, "1101", section=3, coef=0.60)]),
]
RULE_SCHEMA = (
    "rule_no int, line_code string, terms array<struct<budget int, section int, chapter string, "
    "paragraph string, item string, district int, coef double>>"
)

LAYOUT = [
    ("L10", "main", "Income <levy>", 1),
    ("L11", "main", "  of which & interest", 2),
    ("L20", "main", "Profit levy", 3),
    ("L30", "main", "Income, local", 4),
    ("L40", "main", "Property", 5),
    ("L50", "main", "Single levy", 6),
    ("L60", "main", "Reserve", 7),
    ("F10", "footer", "Informational share", 1),
]
LAYOUT_SCHEMA = "line_code string, block string, label string, line_no int"

GROUPS = [("state", "STATE", [1, 3]), ("property", "PROPERTY", [5, 6]), ("local", "LOCAL", [4, 5, 6, 7])]
GROUP_SCHEMA = "group_id string, label string, lines array<int>"
ANCHORS = [("state", 2, 1), ("property", 3, 2), ("local", 6, 3)]
ANCHOR_SCHEMA = "group_id string, after_index int, anchor_no int"
STYLES = [("single", 1, [0, 7]), ("double", 2, [2, 8]), ("emphasis", 3, [4]), ("italic", 4, [0])]
STYLE_SCHEMA = "style string, style_no int, offsets array<int>"

DAY = dt.date(2015, 5, 13)
TREASURY_OF = {83: "022", 87: "025", 18: "097"}
# district, budget, section, chapter, paragraph, item, amount
POSTINGS = [
    (83, 0, "3", "1101", "01", "00", 10001),
    (83, 0, "3", "1101", "08", "00", 1000),
    (87, 0, "1", "1102", "01", "00", 250),
    (87, 0, "1", "1102", "04", "01", 100),
    (18, 0, "3", "1102", "33", "00", 500),
    (83, 1, "4", "1801", "01", "00", 250),
    (87, 1, "4", "1801", "01", "00", 999),
    (18, 1, "1", "1801", "01", "00", 350),
    (83, 1, "2", "1805", "03", "00", 50),
    (87, 1, "5", "1805", "01", "00", 50),
    (18, 1, "1", "1805", "03", "00", -30),
    (83, 0, "1", "9999", "00", "00", 777),
]
POSTING_SCHEMA = (
    "posting_id bigint, report_date date, treasury string, budget int, section string, chapter string, "
    "paragraph string, item string, amount bigint, source_file string, record_no int, loaded_at timestamp"
)

# position, row_id, d83, d87, north, d18, total, styles (main block), worked by hand
EXPECTED_MAIN = [
    (1, "L10", 38, 0, 38, 0, 38, ""),
    (2, "L11", 10, 0, 10, 0, 10, "single italic"),
    (3, "L20", 0, 2, 2, 4, 6, ""),
    (4, "state", 38, 2, 39, 4, 44, "double"),
    (5, "L30", 83, 0, 83, 0, 83, ""),
    (6, "property", 3, 0, 4, 3, 7, "emphasis"),
    (7, "L40", 2, 0, 2, 4, 6, ""),
    (8, "L50", 0, 0, 1, 0, 1, ""),
    (9, "L60", 0, 0, 0, 0, 0, "single"),
    (10, "local", 86, 0, 86, 3, 89, "double"),
]
EXPECTED_FOOTER = [(1, "F10", 66, 0, 66, 0, 66, "")]
EXPECTED_KOPECKS = {"L10": "3750.25", "state": "3750.25", "L30": "8250.75", "F10": "6600.60", "local": "8550.75"}


def build(spark):
    """The golden postings and specification as DataFrames."""
    from revledger.spec import ReportSpec

    rows = []
    for i, (d, b, s, c, p, it, a) in enumerate(POSTINGS):
        rows.append((i + 1, DAY, TREASURY_OF[d], b, s, c, p, it, a, "FT0105D1." + TREASURY_OF[d], i, dt.datetime(2015, 5, 14, 9)))
    postings = spark.createDataFrame(rows, POSTING_SCHEMA)
    spec = ReportSpec.from_frames(
        spark.createDataFrame(TREASURIES, TREASURY_SCHEMA),
        spark.createDataFrame(RULES, RULE_SCHEMA),
        spark.createDataFrame(LAYOUT, LAYOUT_SCHEMA),
        spark.createDataFrame(COLUMNS, COLUMN_SCHEMA),
        spark.createDataFrame(GROUPS, GROUP_SCHEMA),
        spark.createDataFrame(ANCHORS, ANCHOR_SCHEMA),
        spark.createDataFrame(STYLES, STYLE_SCHEMA),
    )
    return postings, spec
