"""Run each stream over the tables in a data directory until all available input is processed.

Each function takes a SparkSession and the directory, writes to shared scratch storage, and
returns the stream's output.
"""

from pyspark.sql import DataFrame, SparkSession

from indexledger import schemas
from indexledger.operators.uploads import summarize_uploads
from indexledger.plans.scratch import create_scratch_store, create_scratch_table
from indexledger.session import new_scratch_path
from indexledger.sources.tables import read_history, table_location
from indexledger.sources.upload_store import UploadStore
from indexledger.streaming import ingest, monitors
from indexledger.streaming.last_known import LastKnownHoldings, start_last_known
from indexledger.streaming.refresh import start_refresh
from indexledger.streaming.reruns import start_rerun_upserts
from indexledger.streaming.runner import StreamSettings
from indexledger.streaming.upload_trigger import (
    TRIGGERED_ROWS_SCHEMA,
    start_upload_trigger,
)


def _run_once_settings(spark: SparkSession) -> StreamSettings:
    return StreamSettings(new_scratch_path(spark, "stream"))


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored pages as a stream and return the contents of the snapshot store."""
    pages_path = table_location(data_dir, "index_pages")
    store = create_scratch_store(spark)
    ingest.start_page_ingest(
        spark, pages_path, store, _run_once_settings(spark)
    ).awaitTermination()
    return store.read()


def stream_join_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the ticker and sector cell streams and return the snapshot rows."""
    ticker_path = table_location(data_dir, "ticker_cells")
    sector_path = table_location(data_dir, "sector_cells")
    output_path = new_scratch_path(spark, "joined")
    ingest.start_view_join(
        spark, ticker_path, sector_path, output_path, _run_once_settings(spark)
    ).awaitTermination()
    return ingest.read_joined_views(spark, output_path)


def stream_refresh_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the snapshot files as they arrive and return the refined table."""
    uploads_path = table_location(data_dir, "snapshot_rows")
    table = create_scratch_table(spark)
    start_refresh(
        spark, uploads_path, table, _run_once_settings(spark)
    ).awaitTermination()
    return table.read_whole(schemas.REFINED.names)


def stream_refine_on_upload_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine on each upload event and return the table with the latest run for each date."""
    events_path = table_location(data_dir, "upload_events")
    uploads_path = table_location(data_dir, "snapshot_rows")
    table = create_scratch_table(spark)
    start_upload_trigger(
        spark, events_path, uploads_path, table, _run_once_settings(spark)
    ).awaitTermination()
    return table.read_whole(TRIGGERED_ROWS_SCHEMA.names)


def stream_apply_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw store, upsert the rerun stream into it, and return a summary per file."""
    store = UploadStore(spark, new_scratch_path(spark, "uploads"))
    store.load(read_history(spark, data_dir))
    reruns_path = table_location(data_dir, "rerun_rows")
    start_rerun_upserts(
        spark, reruns_path, store, _run_once_settings(spark)
    ).awaitTermination()
    return summarize_uploads(store.read(), ["from_rerun"])


def stream_last_known_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshot files into the lookup table of last known holdings and return it."""
    uploads_path = table_location(data_dir, "snapshot_rows")
    lookup = LastKnownHoldings(spark, new_scratch_path(spark, "last-known"))
    start_last_known(
        spark, uploads_path, lookup, _run_once_settings(spark)
    ).awaitTermination()
    return lookup.read()


def stream_upload_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upload events per hour and return the counts."""
    events_path = table_location(data_dir, "upload_events")
    output_path = new_scratch_path(spark, "counts")
    monitors.start_upload_counts(
        spark, events_path, output_path, _run_once_settings(spark)
    ).awaitTermination()
    return monitors.read_upload_counts(spark, output_path)


def stream_capture_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming pages into capture runs per index and return the runs."""
    pages_path = table_location(data_dir, "index_pages")
    output_path = new_scratch_path(spark, "captures")
    monitors.start_capture_runs(
        spark, pages_path, output_path, _run_once_settings(spark)
    ).awaitTermination()
    return monitors.read_capture_runs(spark, output_path)
