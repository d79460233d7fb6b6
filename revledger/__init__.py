"""Rule-driven revenue reporting on Spark.

Treasury statements (fixed-width DBF files) and ledger postings are allocated
to report lines by weighted classification rules and pivoted into per-district
cross-tabs with subtotals, exact decimal arithmetic and half-even rounding,
for any number of report dates in one job.
"""

__version__ = "0.1.0"
