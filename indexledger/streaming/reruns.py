"""Upsert re-collected snapshot files into the raw store as they arrive."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from indexledger import schemas
from indexledger.sources.upload_store import UploadStore
from indexledger.streaming.runner import MicroBatch, StreamSettings


def start_rerun_upserts(
    spark: SparkSession,
    reruns_location: str,
    store: UploadStore,
    settings: StreamSettings,
) -> StreamingQuery:
    """Upsert each batch, keeping the latest upload per file name regardless of arrival order."""

    def upsert_batch(batch: MicroBatch) -> None:
        store.apply_rerun_batch(batch.rows, batch.stream_id, batch.batch_id)

    return settings.start(
        settings.read(spark, reruns_location, schemas.UPLOADED_ROWS), upsert_batch
    )
