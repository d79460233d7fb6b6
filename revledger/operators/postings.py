"""Postings: district lookup and projection of statement records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_district(postings: DataFrame, treasuries: DataFrame, how: str = "inner") -> DataFrame:
    """Attach each posting's district through its treasury, exact code.

    ``how="inner"`` drops unknown treasuries; ``how="left"`` keeps them with a
    null district. Treasuries are a small local relation.
    """
    t = treasuries.select("treasury", F.col("district").cast("int").alias("district"))
    return postings.join(t, "treasury", how)
