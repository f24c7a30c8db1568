"""Audit queries that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from indexledger.audits import captures, snapshots, uploads
from indexledger.operators import views
from indexledger.sources.tables import read_history, read_table


def _read_cell_body_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ticker_cells = read_table(spark, data_dir, "ticker_cells")
    sector_cells = read_table(spark, data_dir, "sector_cells")
    return views.trim_footers(views.union_views(ticker_cells, sector_cells))


def page_capture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collection runs with skipped, duplicate or blank pages, or a missing view."""
    return captures.capture_gaps(read_table(spark, data_dir, "index_pages"))


def page_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header layouts in stored pages and flag the most common one."""
    return captures.header_layouts(read_table(spark, data_dir, "index_pages"))


def unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unparsable numbers that would fail a strict ingest, with their locations."""
    return views.find_unparsable_numbers(_read_cell_body_rows(spark, data_dir))


def view_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that are dropped, duplicated or inconsistent when the two views are joined."""
    return captures.view_mismatches(_read_cell_body_rows(spark, data_dir))


def footer_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the quantities collected per index and day with the page footer totals."""
    return captures.reconcile_footer_totals(read_table(spark, data_dir, "ticker_cells"))


def session_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each session date with its adjacent dates, gap in days, and row and index counts."""
    return snapshots.session_overview(read_history(spark, data_dir))


def missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of sessions for which an index has no snapshot."""
    return snapshots.missing_snapshots(read_history(spark, data_dir))


def stale_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that are unchanged from the index's previous snapshot."""
    return snapshots.stale_snapshots(read_history(spark, data_dir))


def duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company totals inflated by duplicate rows."""
    return snapshots.duplicate_inflation(read_history(spark, data_dir))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spelling variants of company names, with the preferred spelling."""
    return snapshots.name_variants(read_history(spark, data_dir))


def snapshot_weight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each snapshot's weights and sector totals add up."""
    return snapshots.check_weight_sums(read_history(spark, data_dir))


def upload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's notifications with its uploads, including reruns."""
    upload_rows = read_history(spark, data_dir).unionByName(
        read_table(spark, data_dir, "rerun_rows")
    )
    return uploads.reconcile_events(
        read_table(spark, data_dir, "upload_events"), upload_rows
    )


def late_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshot files that landed late, out of order, or with the wrong date in their name."""
    return uploads.late_files(read_history(spark, data_dir))


def trigger_staleness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which dates notification-triggered refinement alone skips or leaves stale."""
    events = read_table(spark, data_dir, "upload_events")
    return uploads.trigger_staleness(events, read_history(spark, data_dir))


def rerun_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare re-collected snapshots with the stored ones."""
    reruns = read_table(spark, data_dir, "rerun_rows")
    return uploads.rerun_differences(read_history(spark, data_dir), reruns)
