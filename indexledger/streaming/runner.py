"""Shared streaming setup: file source, trigger, checkpointing and micro-batch handling."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from indexledger.sources.checked_files import (
    fail_on_sentinels,
    read_checked,
    with_sentinel_defaults,
)
from indexledger.sources.paths import exists, escape_glob

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a failure, the same rows are replayed with the same IDs."""

    rows: DataFrame
    stream_id: str
    batch_id: int


@dataclass(frozen=True)
class StreamSettings:
    """State location, trigger interval and rate limit for a stream.

    `state` is a dedicated directory on shared storage. Without an `interval`, such as "24 hours",
    the stream processes all available files and then stops.
    """

    state: str
    interval: str | None = None
    max_files_per_batch: int | None = None

    def read(self, spark: SparkSession, location: str, schema: StructType) -> DataFrame:
        """Stream Parquet data from a single file or recursively from a directory.

        A file with a missing column prevents a new stream from starting, or fails its batch.
        """
        if not exists(spark, location):
            log.warning("nothing exists at %s yet", location)
        elif not exists(spark, f"{self.state}/checkpoint"):
            read_checked(spark, schema, escape_glob(location))
        reader = spark.readStream.schema(with_sentinel_defaults(schema)).option(
            "recursiveFileLookup", True
        )
        # By default a file is skipped if it arrives with a modification time over a week old.
        reader = reader.option("maxFileAge", "36500d")
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        # Use a glob pattern so the location can be a single file or a path that does not exist yet.
        parent, separator, name = location.rstrip("/").rpartition("/")
        escaped_name = escape_glob(name).replace(",", r"\,")
        return fail_on_sentinels(
            reader.parquet(f"{parent}{separator}{{{escaped_name}}}"), schema
        )

    def start(
        self,
        df: DataFrame,
        handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to `handler`, which must be idempotent."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(MicroBatch(batch_df, stream_id, batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{self.state}/checkpoint")
            .trigger(**trigger)
            .start()
        )
