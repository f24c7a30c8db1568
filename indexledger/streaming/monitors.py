"""Stateful monitoring streams for data collection: hourly event counts and capture runs.

Both aggregate in Spark's state store and emit only the groups updated by each micro-batch.
"""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, expr, lag, window
from pyspark.sql.streaming import StreamingQuery

from indexledger import schemas
from indexledger.session import persisted, session_setting
from indexledger.sources.partitioned import PartitionedDataset
from indexledger.streaming.runner import MicroBatch, StreamSettings

# A gap longer than this between consecutive pages of an index starts a new capture run.
RUN_GAP = "10 minutes"

# Input may be arbitrarily late, so state is never evicted. RocksDB lets it grow beyond the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_HOURLY_COUNTS_SCHEMA = schemas.build_schema(
    hour_start=schemas.TIME,
    event_name=schemas.TEXT,
    event_count=schemas.LONG,
    snapshot_events=schemas.LONG,
    total_bytes=schemas.LONG,
    week=schemas.DATE,
)
_CAPTURE_SLOTS_SCHEMA = schemas.build_schema(
    index_code=schemas.TEXT,
    slot_start=schemas.TIME,
    first_page_at=schemas.TIME,
    last_page_at=schemas.TIME,
    page_count=schemas.LONG,
    ticker_pages=schemas.LONG,
    sector_pages=schemas.LONG,
    day=schemas.DATE,
)


def start_upload_counts(
    spark: SparkSession,
    events_location: str,
    output_root: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Count deduplicated upload events per hour and event name, including late arrivals."""
    counts_df = (
        settings.read(spark, events_location, schemas.UPLOAD_EVENTS)
        .dropDuplicates(["event_id"])
        .groupBy(window("event_time", "1 hour"), "event_name")
        .agg(
            expr("count(*) AS event_count"),
            expr("count_if(endswith(object_key, '.parquet')) AS snapshot_events"),
            expr("coalesce(sum(size_bytes), 0) AS total_bytes"),
        )
        .selectExpr(
            "*",
            "window.start AS hour_start",
            "trunc(date(window.start), 'week') AS week",
        )
    )
    dataset = _hourly_counts_dataset(spark, output_root)
    return _start_upserts(counts_df, dataset, ["hour_start", "event_name"], settings)


def read_upload_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the hourly counts written by `start_upload_counts`."""
    return _hourly_counts_dataset(spark, output_root).read().drop("week")


def start_capture_runs(
    spark: SparkSession, pages_location: str, output_root: str, settings: StreamSettings
) -> StreamingQuery:
    """Aggregate page arrivals per index for `read_capture_runs`.

    Pages are grouped into tumbling windows of length `RUN_GAP`, so all pages in a window belong
    to one run. Unlike a session window, this needs no watermark and allows partial aggregation
    before the shuffle.
    """
    slots_df = (
        settings.read(spark, pages_location, schemas.PAGES)
        .groupBy("index_code", window("stored_at", RUN_GAP))
        .agg(
            expr("min(stored_at) AS first_page_at"),
            expr("max(stored_at) AS last_page_at"),
            expr("count(*) AS page_count"),
            expr("count_if(view_name = 'ticker') AS ticker_pages"),
            expr("count_if(view_name = 'sector') AS sector_pages"),
        )
        .selectExpr("*", "window.start AS slot_start", "date(window.start) AS day")
    )
    dataset = _capture_slots_dataset(spark, output_root)
    return _start_upserts(slots_df, dataset, ["index_code", "slot_start"], settings)


def read_capture_runs(spark: SparkSession, output_root: str) -> DataFrame:
    """Sessionize page arrivals into runs per index. A late page can extend a run or merge two."""
    index_window = Window.partitionBy("index_code").orderBy("slot_start")
    gap_cutoff = lag("last_page_at").over(index_window) + expr(f"INTERVAL {RUN_GAP}")
    return (
        _capture_slots_dataset(spark, output_root)
        .read()
        .withColumn("starts_run", col("first_page_at") > gap_cutoff)
        .withColumn("run_no", count_if("starts_run").over(index_window))
        .groupBy("index_code", "run_no")
        .agg(
            expr("min(first_page_at) AS run_start"),
            expr("max(last_page_at) AS run_end"),
            expr("sum(page_count) AS page_count"),
            expr("sum(ticker_pages) AS ticker_pages"),
            expr("sum(sector_pages) AS sector_pages"),
        )
        .selectExpr(
            "* EXCEPT (run_no)",
            "ticker_pages > 0 AND sector_pages > 0 AS has_both_views",
        )
    )


def _hourly_counts_dataset(spark: SparkSession, root: str) -> PartitionedDataset:
    return PartitionedDataset(spark, root, _HOURLY_COUNTS_SCHEMA, ["week"])


def _capture_slots_dataset(spark: SparkSession, root: str) -> PartitionedDataset:
    return PartitionedDataset(spark, root, _CAPTURE_SLOTS_SCHEMA, ["day"])


def _start_upserts(
    agg_df: DataFrame,
    dataset: PartitionedDataset,
    keys: Sequence[str],
    settings: StreamSettings,
) -> StreamingQuery:
    """Upsert updated aggregates into `dataset` by `keys`. Replaying a batch is idempotent."""

    def upsert_batch(batch: MicroBatch) -> None:
        with persisted(batch.rows.select(dataset.schema.names)) as updates_df:
            dataset.merge_partitions(
                dataset.partitions_of(updates_df),
                lambda df: df.join(updates_df, list(keys), "left_anti").unionByName(
                    updates_df
                ),
            )

    # A query keeps the config it starts with. Values already set by the caller take precedence.
    with ExitStack() as stack:
        for name, value in _ROCKSDB_STATE_SETTINGS.items():
            if agg_df.sparkSession.conf.get(name, None) is None:
                stack.enter_context(session_setting(agg_df.sparkSession, name, value))
        return settings.start(agg_df, upsert_batch, output_mode="update")
