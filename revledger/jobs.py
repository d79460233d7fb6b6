"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder holding the input tables
(``ledger_postings``, ``statement_files``, ``contribution_archives`` and the
specification tables) and returns a DataFrame. Jobs that publish files write
them under a fresh folder inside the session's checkpoint folder unless an
output folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.money import to_major_units
from .operators import audits, contributions, file_audits, reversals, selection, spec_checks, versions
from .operators.layout import layout_order as _layout_order
from .operators.postings import with_district
from .operators.rules import flatten_rules
from .plans import clustering, export, history, imports, ingest, publish, reviews
from .plans import report as rp
from .session import stored, work_dir
from .sources import archives, dbf, landing
from .sources.tables import read_table
from .spec import ReportSpec, load_treasuries
from .streaming import jobs as sj
from .streaming import silence


def _postings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_postings")


def _spec(spark: SparkSession, folder: str) -> ReportSpec:
    return ReportSpec.load(spark, folder)


# --- the report and its stages -------------------------------------------------


def revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each date's ordered, subtotalled, rounded district report from ledger postings."""
    return rp.revenue_report(_postings(spark, folder), _spec(spark, folder))


def report_kopecks(spark: SparkSession, folder: str) -> DataFrame:
    """The full report before rounding, exact kopeck cells."""
    return rp.report_kopecks(_postings(spark, folder), _spec(spark, folder))


def footer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Footer lines per date, zero-filled, unrounded kopecks."""
    return rp.footer_report(_postings(spark, folder), _spec(spark, folder))


def rule_terms_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rule term with wildcards and default coefficients explicit."""
    return flatten_rules(read_table(spark, folder, "rule_book"))


def district_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each posting of a configured treasury with its district."""
    p = _postings(spark, folder).select("posting_id", "report_date", "treasury")
    return with_district(p, load_treasuries(spark, folder)).select("posting_id", "report_date", "treasury", "district")


def term_filter(spark: SparkSession, folder: str, rule_no: int = 1, term_no: int = 1) -> DataFrame:
    """Postings satisfying one rule term (default: the first term of the first rule)."""
    spec = _spec(spark, folder)
    return audits.term_filter(_postings(spark, folder), spec.treasuries, flatten_rules(spec.rule_book), rule_no, term_no)


def rule_match(spark: SparkSession, folder: str) -> DataFrame:
    """Every matching (posting, term) pair."""
    spec = _spec(spark, folder)
    return audits.rule_match(_postings(spark, folder), spec.treasuries, flatten_rules(spec.rule_book))


def weighted_term_sum(spark: SparkSession, folder: str) -> DataFrame:
    """coef x matched amount per date, term and district."""
    return rp.allocate(_postings(spark, folder), _spec(spark, folder)).weighted


def line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted terms added per date, line and district."""
    return rp.allocate(_postings(spark, folder), _spec(spark, folder)).totals


def district_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Line totals with a column per reported district."""
    return rp.district_pivot(_postings(spark, folder), _spec(spark, folder))


def layout_zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every main line on every report date, zeros where nothing matched."""
    return rp.layout_zero_fill(_postings(spark, folder), _spec(spark, folder))


def footer_code_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Line totals of footer lines only."""
    return rp.footer_code_filter(_postings(spark, folder), _spec(spark, folder))


def derived_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Main lines with group columns summed from unrounded district cells."""
    return rp.derived_columns(_postings(spark, folder), _spec(spark, folder))


def group_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Every subtotal group per date."""
    return rp.group_subtotals(_postings(spark, folder), _spec(spark, folder))


def layout_order(spark: SparkSession, folder: str) -> DataFrame:
    """Layout lines with their 0-based index within the block."""
    return _layout_order(read_table(spark, folder, "report_layout")).select("block", "line_code", "line_no", "line_index")


def interleave_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Main lines and anchored subtotals with sort keys, per date."""
    return rp.interleave_subtotals(_postings(spark, folder), _spec(spark, folder))


def report_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Main-block rows numbered from 1 per date."""
    return rp.report_positions(_postings(spark, folder), _spec(spark, folder))


def row_style_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Display styles of every main-block row per date."""
    return rp.row_style_tags(_postings(spark, folder), _spec(spark, folder))


def round_half_even(spark: SparkSession, folder: str) -> DataFrame:
    """Each main-line cell in kopecks and as shown whole units."""
    return rp.round_half_even(_postings(spark, folder), _spec(spark, folder))


def group_digits(spark: SparkSession, folder: str, mark: str | None = " ", grouping: bool = True) -> DataFrame:
    """Shown amounts as display text."""
    return rp.group_digits(_postings(spark, folder), _spec(spark, folder), mark, grouping)


def report_date_labels(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Date labels and output file names per report date."""
    return rp.report_date_labels(_postings(spark, folder), as_of)


def rounding_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows where a shown group column differs from its shown parts."""
    spec = _spec(spark, folder)
    return rp.rounding_gap_audit(rp.revenue_report(_postings(spark, folder), spec), spec)


# --- audits of postings and rules ---------------------------------------------


def unmatched_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Posting rows that reach no report line, with the reason."""
    spec = _spec(spark, folder)
    return audits.unmatched_postings(_postings(spark, folder), spec.treasuries, flatten_rules(spec.rule_book), spec.layout)


def multi_line_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings feeding two or more report lines."""
    return audits.multi_line_postings(rule_match(spark, folder))


def overlapping_term_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Postings matched by two or more terms of one line."""
    return audits.overlapping_term_matches(rule_match(spark, folder))


def rule_term_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Postings and money caught by every rule term."""
    spec = _spec(spark, folder)
    alloc = rp.allocate(_postings(spark, folder), spec)
    return audits.rule_term_coverage(flatten_rules(spec.rule_book), alloc.sums)


def allocation_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Posted, matched and unallocated money per date and district."""
    spec = _spec(spark, folder)
    return audits.allocation_reconciliation(_postings(spark, folder), spec.treasuries, flatten_rules(spec.rule_book))


def daily_chapter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and money per date, district, budget and chapter."""
    return audits.daily_chapter_totals(_postings(spark, folder), load_treasuries(spark, folder))


def duplicate_posting_report(spark: SparkSession, folder: str) -> DataFrame:
    """Postings delivered more than once."""
    return audits.duplicate_posting_report(_postings(spark, folder))


def late_postings(spark: SparkSession, folder: str, lag_days: int = 1) -> DataFrame:
    """Report dates that received rows after their report was due."""
    return audits.late_postings(_postings(spark, folder), lag_days)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount quantiles per budget and chapter."""
    return audits.approx_amount_quantiles(_postings(spark, folder))


def unmatched_code_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """The codes carrying the most money that no rule matches."""
    return audits.unmatched_code_heavy_hitters(unmatched_postings(spark, folder))


def spec_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Findings in the report specification."""
    spec = _spec(spark, folder)
    return spec_checks.spec_validation(spec, flatten_rules(spec.rule_book))


def rule_book_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rule terms that cannot apply or look suspicious."""
    rb = read_table(spark, folder, "rule_book")
    return spec_checks.rule_book_validation(rb, flatten_rules(rb), load_treasuries(spark, folder))


def share_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient shares per identical rule filter across main lines."""
    spec = _spec(spark, folder)
    return spec_checks.share_completeness(flatten_rules(spec.rule_book), spec.layout)


# --- statement files ------------------------------------------------------------


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "statement_files")


def _file_names(spark: SparkSession, folder: str) -> DataFrame:
    return _files(spark, folder).select("file_id", "path", "file_name")


def file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files with the parts of their statement names."""
    return landing.file_catalog(_files(spark, folder))


def base36_date(spark: SparkSession, folder: str) -> DataFrame:
    """Report dates decoded from statement names and folder years."""
    return landing.base36_dates(_files(spark, folder))


def malformed_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files whose names cannot yield a report input, with every reason."""
    return landing.malformed_file_names(_file_names(spark, folder))


def batch_date_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Folders holding statements of several report dates."""
    return landing.batch_date_conflicts(landing.file_catalog(_file_names(spark, folder)))


def dbf_header_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Header fields of every statement file."""
    return dbf.dbf_headers(_files(spark, folder))


def dbf_field_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Field descriptors of every statement file."""
    return dbf.dbf_fields(_files(spark, folder))


def dbf_statement_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete fixed-width record of every statement file."""
    return dbf.dbf_records(_files(spark, folder)).select("file_id", "record_no", "record")


def dbf_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Structure checks of every statement file."""
    return dbf.integrity(_files(spark, folder))


def statement_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each statement file enters the report."""
    return selection.statement_selection(_files(spark, folder), load_treasuries(spark, folder))


def unknown_treasury_check(spark: SparkSession, folder: str) -> DataFrame:
    """Selected statement files of unconfigured treasuries."""
    return selection.unknown_treasuries(_files(spark, folder), load_treasuries(spark, folder))


def batch_report_date(spark: SparkSession, folder: str) -> DataFrame:
    """The date of each landing folder by its first selected statement."""
    return selection.batch_report_date(_files(spark, folder), load_treasuries(spark, folder))


def posting_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Typed posting fields of every record of every parsable statement."""
    return ingest.posting_projection(_files(spark, folder))


def statement_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Files and records of selected statements the ingest leaves out."""
    return ingest.quarantine(_files(spark, folder), load_treasuries(spark, folder))


def deleted_record_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Ingested records flagged deleted, per file."""
    return ingest.deleted_record_audit(_files(spark, folder), load_treasuries(spark, folder))


def consolidated_scope_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated treasuries whose state files of both scopes were taken for a date."""
    return ingest.consolidated_scope_overlap(_files(spark, folder), load_treasuries(spark, folder))


def missing_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Configured treasuries without a usable statement for a budget on a report date."""
    return ingest.missing_statements(_files(spark, folder), load_treasuries(spark, folder))


def statement_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per taken statement file: records announced, complete, ingested and left out, and money ingested."""
    return ingest.file_reconciliation(_files(spark, folder), load_treasuries(spark, folder))


def ledger_statement_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Loader postings against postings decoded from the statement files, per date, treasury and budget."""
    decoded = ingest.statement_postings(_files(spark, folder), load_treasuries(spark, folder))
    return audits.ledger_statement_reconciliation(_postings(spark, folder), decoded)


def resent_statement_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Statement files delivered more than once with identical name and bytes."""
    return file_audits.resent_statements(_files(spark, folder))


def statement_ingest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Decode selected statements into a postings table partitioned by report date.

    Writes ``postings`` and ``quarantine`` under ``output`` (a fresh folder in
    the checkpoint folder by default) and returns the postings as stored. A date that
    is stored already is replaced, so a later run must bring all of a date's files.
    """
    out = output or work_dir(spark, "statement_ingest")
    files, treasuries = _files(spark, folder), load_treasuries(spark, folder)
    dates = selection.taken_files(files, treasuries).select("report_date")
    ingest.store_statements(files, treasuries, out, dates)
    return ingest.read_by_date(spark, f"{out}/postings", ingest.POSTING_COLUMNS)


# --- contribution archives ---------------------------------------------------------


def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contribution_archives")


def zip_member_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Members of every readable contribution archive."""
    return archives.zip_members(_archives(spark, folder))


def contribution_record_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The amount of every record of every archive member."""
    members = archives.zip_members(_archives(spark, folder))
    return archives.contribution_records(members).select("archive_id", "member_name", "record_no", "amount")


def archive_member_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Archive members of configured treasuries."""
    return contributions.archive_member_filter(_archives(spark, folder), load_treasuries(spark, folder))


def contribution_total(spark: SparkSession, folder: str) -> DataFrame:
    """Records and amount of kept members per date."""
    return contributions.contribution_total(_archives(spark, folder), load_treasuries(spark, folder))


def contribution_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each archive date's contribution total (null when nothing was readable)."""
    return contributions.contribution_totals(_archives(spark, folder), load_treasuries(spark, folder))


def contribution_by_treasury(spark: SparkSession, folder: str) -> DataFrame:
    """Contribution totals per date and treasury."""
    return contributions.contribution_by_treasury(_archives(spark, folder), load_treasuries(spark, folder))


def contribution_archive_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Archive and member problems affecting contribution totals."""
    return contributions.contribution_archive_validation(_archives(spark, folder), load_treasuries(spark, folder))


# --- publishing ---------------------------------------------------------------------


def report_xml_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One windows-1251 XML document per report date, written under ``output/documents``."""
    out = output or work_dir(spark, "report_xml_export")
    spec = _spec(spark, folder)
    k = rp.kopecks_from_allocation(rp.allocate(_postings(spark, folder), spec), spec)
    docs = stored(export.xml_documents(k, spec), "xml_documents")
    export.write_documents(docs, f"{out}/documents").count()
    return docs.select("report_date", "file_name", "content")


def report_html_export(spark: SparkSession, folder: str, output: str | None = None, as_of=None) -> DataFrame:
    """One HTML page per report date with footer and contribution line, written under ``output/documents``."""
    out = output or work_dir(spark, "report_html_export")
    spec = _spec(spark, folder)
    report = rp.revenue_report(_postings(spark, folder), spec)
    contrib = contributions.contribution_totals(_archives(spark, folder), spec.treasuries)
    docs = stored(export.html_documents(report, contrib, spec, as_of), "html_documents")
    export.write_documents(docs, f"{out}/documents").count()
    return docs.select("report_date", "file_name", "content")


def revenue_report_from_files(spark: SparkSession, folder: str, output: str | None = None, as_of=None) -> DataFrame:
    """The daily report straight from statement files, with postings, quarantine and documents written."""
    out = output or work_dir(spark, "revenue_report_from_files")
    return publish.report_from_files(spark, _files(spark, folder), _archives(spark, folder), _spec(spark, folder), out, as_of)


def ledger_snapshot(spark: SparkSession, folder: str, output: str | None = None, dates: list | None = None) -> DataFrame:
    """Postings and line totals stored by report date; returns the line-total store."""
    out = output or work_dir(spark, "ledger_snapshot")
    return publish.ledger_snapshot(_postings(spark, folder), _spec(spark, folder), out, dates)


def incremental_report_refresh(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Refresh the stored reports of dates with postings loaded since the last run."""
    out = store or work_dir(spark, "incremental_report_refresh")
    return publish.refresh_reports(_postings(spark, folder), _spec(spark, folder), out)


def landing_folder_report(spark: SparkSession, folder: str, landing_folder: str, output: str | None = None) -> DataFrame:
    """Every date's report and contribution total straight from a landing folder of real files.

    ``folder`` holds the specification tables. Files whose name starts with ``ev.`` are
    archives, all others statements. Postings, findings and pages are written to ``output``.
    """
    out = output or work_dir(spark, "landing_folder_report")
    landed, spec = landing.read_landing(spark, landing_folder), _spec(spark, folder)
    is_archive = F.col("file_name").startswith("ev.")
    archived = landed.filter(is_archive).withColumnRenamed("file_id", "archive_id")
    report = publish.report_from_files(spark, landed.filter(~is_archive), archived, spec, out)
    totals = contributions.contribution_totals(archived, spec.treasuries)
    totals = totals.select("report_date", to_major_units(F.col("amount")).alias("contribution"))
    return report.join(totals, "report_date", "left")


def merged_folder_report(spark: SparkSession, folder: str) -> DataFrame:
    """One report per landing folder, late deliveries included."""
    return reviews.merged_folder_report(_files(spark, folder), _spec(spark, folder))


def monthly_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly and year-to-date revenue per report row and column, beside the previous year."""
    return reviews.monthly_revenue_report(_postings(spark, folder), _spec(spark, folder))


# --- reviews --------------------------------------------------------------------------


def report_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What each stored report version changed against the one before."""
    return reviews.report_changes(read_table(spark, folder, "stored_reports"))


def rule_change_preview(spark: SparkSession, folder: str, proposal: DataFrame | None = None) -> DataFrame:
    """Line totals that a proposed rule book would change; by default shares of 85:15 become 90:10."""
    book = read_table(spark, folder, "rule_book")
    proposal = proposal if proposal is not None else reviews.with_coefs(book, {"0.85": "0.9", "0.15": "0.1"})
    return reviews.rule_change_preview(_postings(spark, folder), load_treasuries(spark, folder), book, proposal)


def double_counted_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The part of each line total that comes from statements delivered more than once."""
    return reviews.double_counted_revenue(_files(spark, folder), load_treasuries(spark, folder), read_table(spark, folder, "rule_book"))


def ledger_row_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Single postings that the loader dropped, doubled or altered against the statement files."""
    decoded = ingest.read_statements(_files(spark, folder), load_treasuries(spark, folder)).filter("amount is not null")
    return audits.ledger_row_differences(_postings(spark, folder), decoded)


def reversal_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Reversals on the clearing accounts, each with the posting it cancels."""
    return reversals.match_reversals(read_table(spark, folder, "clearing_postings"))


def amended_statement_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Archived statements that were sent again with some records changed."""
    return versions.amended_statements(read_table(spark, folder, "statement_archive"))


def rule_term_containment(spark: SparkSession, folder: str) -> DataFrame:
    """Rule terms whose postings another term catches entirely."""
    return spec_checks.rule_term_containment(flatten_rules(read_table(spark, folder, "rule_book")))


# --- over time --------------------------------------------------------------------------


def report_as_of(spark: SparkSession, folder: str, cut_offs: list | None = None) -> DataFrame:
    """Every date's report as it stood at each cut-off date, by default at the start of each quarter."""
    return history.report_as_of(_postings(spark, folder), _spec(spark, folder), cut_offs or history.quarter_starts())


def classification_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per district over the whole budget classification, with subtotals."""
    return audits.classification_rollup(_postings(spark, folder), load_treasuries(spark, folder))


def revenue_outliers(spark: SparkSession, folder: str, k: float = 10) -> DataFrame:
    """Days on which a report line collected far more or less than it recently did."""
    return history.revenue_outliers(_postings(spark, folder), _spec(spark, folder), k)


def plan_fulfilment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly and yearly revenue per line and district beside the plan in force."""
    return history.plan_fulfilment(_postings(spark, folder), _spec(spark, folder), read_table(spark, folder, "revenue_plan"))


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's monthly revenue for the coming year, and the forecast a year ago beside what came."""
    return history.revenue_forecast(_postings(spark, folder), _spec(spark, folder))


def distinct_code_history(spark: SparkSession, folder: str, spans: list | None = None, output: str | None = None) -> DataFrame:
    """How many classification codes were in use over each span of dates, by default every quarter and year.

    One sketch per date and budget is stored below ``output``; spans are counted from these.
    """
    store = f"{output or work_dir(spark, 'distinct_code_history')}/code_sketches"
    history.code_sketches(_postings(spark, folder)).write.parquet(store)
    sketches = spark.read.parquet(store)
    ends = [F.coalesce(end("report_date"), F.current_date()) for end in (F.min, F.max)]
    return history.distinct_codes(sketches, spans or history.quarters_and_years(*sketches.agg(*ends).first()))


def clustered_ledger_store(spark: SparkSession, folder: str, output: str | None = None, files: int = 64) -> DataFrame:
    """The ledger stored so that lookups by date, treasury or chapter read few files; returns the store."""
    out = output or work_dir(spark, "clustered_ledger_store")
    postings = _postings(spark, folder)
    clustering.write_clustered(postings, f"{out}/ledger", files)
    return spark.read.schema(postings.schema).parquet(f"{out}/ledger")


def report_archive_import(spark: SparkSession, folder: str, documents: str, output: str | None = None) -> DataFrame:
    """The XML reports below the folder ``documents`` as a table; ``folder`` holds the specification."""
    out = output or work_dir(spark, "report_archive_import")
    return imports.import_reports(spark, documents, _spec(spark, folder), out)


# --- streaming ----------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str, output: str | None, checkpoint: str | None):
    root = output or work_dir(spark, name)
    return root, checkpoint or f"{root}/_checkpoint"


def statement_ingest_stream(
    spark: SparkSession, folder: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Ingest statement files as a stream until all landed files are processed; returns the postings."""
    root, ckpt = _stream_dirs(spark, "statement_ingest_stream", output, checkpoint)
    files = sj.file_stream(spark, sj.table_glob(folder, "statement_files"))
    sj.run(sj.start_statement_ingest(files, load_treasuries(spark, folder), root, ckpt))
    return ingest.read_by_date(spark, f"{root}/postings", ingest.POSTING_COLUMNS)


def streaming_unknown_treasury_alerts(
    spark: SparkSession, folder: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Alerts for landed statements of unconfigured treasuries, each file once."""
    root, ckpt = _stream_dirs(spark, "streaming_unknown_treasury_alerts", output, checkpoint)
    files = sj.file_stream(spark, sj.table_glob(folder, "statement_files"))
    sj.run(sj.start_unknown_treasury_alerts(files, load_treasuries(spark, folder), root, ckpt))
    return spark.read.parquet(f"{root}/alerts").select("file_id", "file_name", "treasury")


def streaming_line_totals(
    spark: SparkSession, folder: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Line totals kept current from a stream of postings."""
    root, ckpt = _stream_dirs(spark, "streaming_line_totals", output, checkpoint)
    postings = sj.file_stream(spark, sj.table_glob(folder, "ledger_postings"))
    sj.run(sj.start_line_totals(postings, _spec(spark, folder), root, ckpt))
    return sj.current_line_totals(spark, root)


def streaming_revenue_report(
    spark: SparkSession, folder: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Every date's report kept current from a stream of postings."""
    root, ckpt = _stream_dirs(spark, "streaming_revenue_report", output, checkpoint)
    spec = _spec(spark, folder)
    postings = sj.file_stream(spark, sj.table_glob(folder, "ledger_postings"))
    sj.run(sj.start_line_totals(postings, spec, root, ckpt, with_report=True))
    return sj.current_report(spark, root, spec)


def streaming_contribution_totals(
    spark: SparkSession, folder: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Contribution totals per date kept current from a stream of archives."""
    root, ckpt = _stream_dirs(spark, "streaming_contribution_totals", output, checkpoint)
    archives_stream = sj.file_stream(spark, sj.table_glob(folder, "contribution_archives"))
    sj.run(sj.start_contribution_totals(archives_stream, load_treasuries(spark, folder), root, ckpt))
    return sj.current_contribution_totals(spark, root)


def silent_treasury_alerts(
    spark: SparkSession, folder: str, output: str | None = None, checkpoint: str | None = None, days: int = 14
) -> DataFrame:
    """Configured treasuries that delivered nothing for several days, from a stream of landed files."""
    root, ckpt = _stream_dirs(spark, "silent_treasury_alerts", output, checkpoint)
    files = sj.file_stream(spark, sj.table_glob(folder, "statement_files")).select("path", "file_name", "modified")
    sj.run(silence.start_silence_alerts(files, root, ckpt, days))
    return silence.current_silences(spark, root, load_treasuries(spark, folder), days)
