"""The raw store of uploaded snapshot files, upserted by file name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from indexledger import schemas
from indexledger.functions.dates import date_in_file_name
from indexledger.operators.uploads import (
    find_conflicting_keys,
    with_arrival_flag,
    keep_latest_uploads,
    union_with_arrivals,
)
from indexledger.session import measured
from indexledger.sources.partitioned import PartitionedDataset

_STORED_ROWS_SCHEMA = schemas.build_schema(
    *schemas.UPLOADED_ROWS,
    from_rerun=schemas.BOOLEAN,
    stream_id=schemas.TEXT,
    batch_id=schemas.LONG,
    name_date=schemas.DATE,
)


class UploadStore:
    """Stores the unmodified rows of the latest upload for each `object_key`.

    Rows are partitioned by the date in the file name rather than the date in the data. All uploads
    of a file therefore share a partition, and a merge rewrites only the affected partitions.
    Applying reruns is idempotent, even after an interruption.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._dataset = PartitionedDataset(
            spark, root, _STORED_ROWS_SCHEMA, ["name_date"]
        )

    def read(self) -> DataFrame:
        """Read all stored rows, including the `from_rerun` flag."""
        return self._dataset.read().drop("stream_id", "batch_id", "name_date")

    def finish_merge(self) -> None:
        """Complete an interrupted upsert so that the store is readable again."""
        self._dataset.finish_merge()

    def load(self, uploads: DataFrame) -> None:
        """Run a full load of the initial uploads, overwriting any existing data."""
        df = with_arrival_flag(_to_stored_rows(uploads, from_rerun=False), arrived=True)
        with measured(find_conflicting_keys(df)) as conflicting_keys:
            self._dataset.replace_all(keep_latest_uploads(df, conflicting_keys))

    def apply_reruns(self, reruns: DataFrame) -> None:
        """Upsert whole uploads, keeping the latest `landed_at` and preferring the rerun on ties."""
        incoming_df = _to_stored_rows(reruns, from_rerun=True)
        self._dataset.merge_partitions(
            self._dataset.partitions_of(incoming_df),
            lambda existing_df: keep_latest_uploads(
                union_with_arrivals(existing_df, incoming_df)
            ),
        )

    def apply_rerun_batch(
        self, reruns: DataFrame, stream_id: str, batch_id: int
    ) -> None:
        """Upsert one micro-batch of reruns. An upload may span several batches.

        Rows are tagged with their batch ID, so a replay replaces them instead of adding duplicates.
        """
        incoming_df = _to_stored_rows(
            reruns, from_rerun=True, stream_id=stream_id, batch_id=batch_id
        )
        is_same_stream = col("stream_id").eqNullSafe(stream_id)

        def upsert(existing_df: DataFrame) -> DataFrame:
            retained_df = existing_df.filter(
                ~is_same_stream | (col("batch_id") != batch_id)
            )
            return keep_latest_uploads(
                retained_df.unionByName(incoming_df).withColumn(
                    "arrived", is_same_stream
                )
            )

        self._dataset.merge_partitions(self._dataset.partitions_of(incoming_df), upsert)


def _to_stored_rows(uploads: DataFrame, **lineage: object) -> DataFrame:
    return uploads.selectExpr(*schemas.UPLOADED_ROWS.names).select(
        "*",
        *(lit(value).alias(name) for name, value in lineage.items()),
        date_in_file_name(col("object_key")).alias("name_date"),
    )
