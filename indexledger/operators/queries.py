"""Run individual ingest and refine stages on a data directory without publishing.

Useful for dry runs and for tracing a published value back to its source rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from indexledger import schemas
from indexledger.operators import calendar, change, views
from indexledger.session import materialize
from indexledger.sources.pages import page_body_rows, small_page_batches
from indexledger.sources.tables import read_history, read_table


def _snapshot_by_recency(spark: SparkSession, data_dir: str, recency: int) -> DataFrame:
    history = read_history(spark, data_dir)
    dates = calendar.latest_sessions(history, recency)[recency - 1 :]
    return schemas.conform(
        calendar.with_valid_session_date(calendar.filter_sessions(history, dates)),
        schemas.SNAPSHOTS,
    )


def daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot rows that ingesting the stored pages would write."""
    body_rows = page_body_rows(read_table(spark, data_dir, "index_pages"))
    with small_page_batches(spark):
        materialized = materialize(body_rows, "body-rows")
    return views.snapshots(materialized)


def scan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refine input: all history rows with a valid date, typed as `session_date`."""
    return schemas.conform(
        calendar.with_valid_session_date(read_history(spark, data_dir)),
        schemas.SNAPSHOTS,
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows for the latest date."""
    return _snapshot_by_recency(spark, data_dir, 1)


def completed_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date's rows, forward-filling missing indexes from their last snapshot."""
    history = read_history(spark, data_dir)
    latest_date = max(calendar.latest_sessions(history, 1), default=date.min)
    return calendar.forward_fill_snapshots(history, latest_date).select(
        *schemas.SNAPSHOTS.names, "collected_on"
    )


def previous_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows for the second most recent date, if there is one."""
    return _snapshot_by_recency(spark, data_dir, 2)


def current_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total quantity per company and sector on the latest date."""
    return change.session_totals(latest_snapshot(spark, data_dir))


def previous_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline totals for the latest date, including companies no longer present."""
    return change.session_totals(previous_snapshot(spark, data_dir))


def session_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the refine job would publish."""
    return change.latest_change(read_history(spark, data_dir))


def session_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a backfill would publish."""
    return change.change_history(read_history(spark, data_dir))
