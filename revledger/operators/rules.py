"""Rule terms and the many-to-many match of postings against them.

A rule gives a report line a list of terms. A term names a budget and a
chapter, optionally a section, paragraph, item and district, and a
coefficient. A posting matches a term when every named field is equal; an
absent field is a wildcard. Every matching term counts: terms overlap and add.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


TERM_FIELDS = ("budget", "section", "chapter", "paragraph", "item", "district")


def flatten_rules(rule_book: DataFrame) -> DataFrame:
    """One row per term: wildcards stay null, ``coef`` defaults to 1, ``valid`` needs budget and chapter.

    ``section`` becomes the decimal text of its integer, as statements store it.
    """
    t = rule_book.select("rule_no", "line_code", F.posexplode("terms").alias("pos", "t"))
    return t.select(
        F.col("rule_no").cast("int").alias("rule_no"),
        (F.col("pos") + 1).cast("int").alias("term_no"),
        F.col("line_code"),
        F.col("t.budget").cast("int").alias("budget"),
        F.col("t.section").cast("bigint").cast("string").alias("section"),
        F.col("t.chapter").alias("chapter"),
        F.col("t.paragraph").alias("paragraph"),
        F.col("t.item").alias("item"),
        F.col("t.district").cast("int").alias("district"),
        F.coalesce(F.col("t.coef").cast("decimal(9,6)"), F.lit(1).cast("decimal(9,6)")).alias("coef"),
        (F.col("t.budget").isNotNull() & F.col("t.chapter").isNotNull()).alias("valid"),
    )


def term_side(terms: DataFrame) -> DataFrame:
    """Valid terms with their filter fields renamed ``t_<field>`` for joining."""
    return terms.filter("valid").select(
        "rule_no",
        "term_no",
        "line_code",
        "coef",
        *[F.col(f).alias(f"t_{f}") for f in TERM_FIELDS],
    )


def match_condition(p: DataFrame | None = None) -> Column:
    """Posting-term match: equal budget and chapter, other named fields equal.

    Budget and chapter are equi-join keys, so the join plans as a hash join;
    the optional fields are residual conditions. Postings without a district
    (unknown treasury) never match.
    """
    cond = (F.col("budget") == F.col("t_budget")) & (F.col("chapter") == F.col("t_chapter"))
    for f in ("section", "paragraph", "item", "district"):
        cond = cond & (F.col(f"t_{f}").isNull() | (F.col(f) == F.col(f"t_{f}")))
    return cond & F.col("district").isNotNull()


def with_matches(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Every posting once, with ``matches``: the line codes of the valid terms it matches, in an array.

    Terms are gathered by budget and chapter first, so the postings are read and joined
    once and keep their number of rows. Postings without a district match nothing.
    """
    fields = ["section", "paragraph", "item", "district"]
    valid = terms.filter("valid").select("budget", "chapter", F.struct("line_code", *fields).alias("term"))
    by_code = valid.groupBy("budget", "chapter").agg(F.collect_list("term").alias("terms"))

    def applies(term: Column) -> Column:
        same = F.col("district").isNotNull()
        for f in fields:
            same = same & (term[f].isNull() | F.coalesce(term[f] == F.col(f), F.lit(False)))
        return same

    found = F.coalesce(F.filter("terms", applies)["line_code"], F.array().cast("array<string>"))
    return postings.join(by_code, ["budget", "chapter"], "left").withColumn("matches", found).drop("terms")


def join_terms(postings: DataFrame, terms: DataFrame, how: str = "inner") -> DataFrame:
    """Join postings (with ``district``) to the valid terms they match.

    The term list is a local relation of a few hundred rows (see
    :class:`revledger.spec.ReportSpec`), which Spark broadcasts for its size:
    no shuffle of postings and no skew from hot codes.
    """
    t = term_side(terms)
    joined = postings.join(t, match_condition(), how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"t_{f}" for f in TERM_FIELDS])
