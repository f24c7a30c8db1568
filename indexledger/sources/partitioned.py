"""A Parquet dataset with partition-level reads, overwrites and merges."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import StructType

from indexledger.operators.groups import MAX_GROUP_ROWS, join_null_safe
from indexledger.schemas import LONG, conform, build_schema
from indexledger.session import session_setting, get_shuffle_partitions, create_small_df
from indexledger.sources.paths import (
    list_child_names,
    is_flag_set,
    require_replaceable,
    set_flag,
)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_HOT_FRACTION = 0.1
_OPEN_FILES_PER_TASK = 32

# Row count for each value of the leading partition column.
PartitionCounts = Mapping[object, int]


class UnfinishedMergeError(RuntimeError):
    """Raised when a merge commit is in progress or was interrupted; partitions may be missing."""


@contextmanager
def clustered_for_write(
    rows: DataFrame, partition_by: Sequence[str], counts: PartitionCounts | None = None
) -> Iterator[DataFrame]:
    """Rebalance rows for a partitioned write: one file per small partition, many per skewed one.

    Spark splits partitions by byte size, which misses skew from join fan-out because the repeated
    rows compress to almost nothing. For join output, pass `counts` to salt the hot values.
    """
    if counts:
        salted_df = _salt_hot_values(rows, partition_by[0], counts)
        clustered_df = salted_df.hint("rebalance", *partition_by, "_piece").drop(
            "_piece"
        )
    else:
        clustered_df = rows.hint("rebalance", *partition_by)
    # Per-file overhead dominates for small partitions, so AQE must not coalesce them into one task.
    min_partition_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with session_setting(rows.sparkSession, min_partition_size_key, "1k"):
        yield clustered_df


def _salt_hot_values(
    rows: DataFrame, column: str, counts: PartitionCounts
) -> DataFrame:
    """Add a `_piece` salt column that splits each hot value of `column` into task-sized buckets."""
    spark = rows.sparkSession
    total_rows = sum(counts.values())
    rows_per_task = max(total_rows / get_shuffle_partitions(spark), MAX_GROUP_ROWS)
    threshold = max(rows_per_task, _HOT_FRACTION * total_rows)
    hot_values = [
        (value, ceil(n / rows_per_task)) for value, n in counts.items() if n > threshold
    ]
    if not hot_values:
        return rows.withColumn("_piece", lit(0))
    bucket_counts_df = create_small_df(
        spark, hot_values, build_schema(rows.schema[column], _pieces=LONG)
    )
    # Hashing the partition ID spreads duplicate rows and, unlike a random salt, is stable on retry.
    salt = expr("pmod(xxhash64(spark_partition_id(), *), _pieces)")
    joined_df = join_null_safe(rows, broadcast(bucket_counts_df), [column], "left")
    return joined_df.withColumn("_piece", salt).drop("_pieces")


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let tasks use concurrent writers, one per partition, instead of sorting rows.

    This suits data that is already roughly clustered by partition. A task that reaches the open
    file limit falls back to sorting its remaining rows.
    """
    max_writers = str(_OPEN_FILES_PER_TASK)
    return session_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", max_writers
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily run partition discovery with one task per core instead of one per folder."""
    tasks = str(spark.sparkContext.defaultParallelism)
    return session_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks
    )


class PartitionedDataset:
    """A Snappy Parquet dataset with a declared schema. Supports only one writer at a time.

    The leading partition column must have low cardinality, such as a date: its values are the only
    ones collected on the driver. See `clustered_for_write` for the `counts` parameter on writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: Sequence[str] = ("session_date",),
        write_options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self._write_options = dict(write_options or {})
        self._prefix = f"{self.partition_by[0]}="
        self._merged_rows = f"{self.root}/_merge/rows"
        self._merge_pending = f"{self.root}/_merge/pending"

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the whole dataset, or list and read only the given leading partition values.

        Returns an empty DataFrame if the dataset has never been written.
        """
        folders = self._folders(partitions)
        if not folders:
            return conform(self.spark.range(0), self.schema).limit(0)
        paths = [self.root] if partitions is None else folders.values()
        with batched_listing(self.spark):
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", self.root)
                .parquet(*paths)
            )
        return df.selectExpr(*self.schema.names)

    def dates(self) -> list[date]:
        """Return the partition dates in ascending order, using folder names only."""
        return sorted(
            map(date.fromisoformat, self._folders().keys() - {NULL_PARTITION})
        )

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the distinct values of the leading partition column in `rows`."""
        return [
            row[0] for row in rows.select(self.partition_by[0]).distinct().collect()
        ]

    def count_partitions(self, rows: DataFrame) -> PartitionCounts:
        """Return the row count for each value of the leading partition column in `rows`."""
        return dict(rows.groupBy(self.partition_by[0]).count().collect())

    def replace_partitions(
        self, rows: DataFrame, counts: PartitionCounts | None = None
    ) -> None:
        """Replace only the partitions present in `rows`, using dynamic partition overwrite.

        New files are staged and committed only after every task has succeeded, so no partition
        is ever partially written.
        """
        self._overwrite(rows, "dynamic", counts)

    def merge_partitions(
        self,
        partitions: Sequence[object],
        merge_fn: Callable[[DataFrame], DataFrame],
        counts: PartitionCounts | None = None,
    ) -> None:
        """Overwrite `partitions` with the result of applying `merge_fn` to their existing rows.

        The existing rows have no other copy, so an interrupted overwrite would lose them. The
        merged rows are therefore staged first, letting the next merge finish an interrupted commit.
        """
        self.finish_merge()
        merged_df = merge_fn(self.read(partitions))
        if not self._folders(partitions):
            self.replace_partitions(merged_df, counts)
            return
        conform(merged_df, self.schema).write.parquet(
            self._merged_rows, mode="overwrite"
        )
        set_flag(self.spark, self._merge_pending, True)
        self.finish_merge(counts)

    def finish_merge(self, counts: PartitionCounts | None = None) -> None:
        """Commit the staged rows of a pending merge, if there is one."""
        if is_flag_set(self.spark, self._merge_pending):
            staged_df = self.spark.read.schema(self.schema).parquet(self._merged_rows)
            self.replace_partitions(staged_df, counts)
            set_flag(self.spark, self._merge_pending, False)

    def replace_all(self, rows: DataFrame, clustered: bool = False) -> None:
        """Overwrite the entire dataset with `rows`. The dataset is empty until the write succeeds.

        Set `clustered` to skip the shuffle when each task already holds only a few partitions.
        """
        require_replaceable(self.spark, self.root, self._prefix)
        if clustered:
            with unsorted_writes(rows.sparkSession):
                self._write(conform(rows, self.schema), "static")
        else:
            self._overwrite(rows, "static")

    def _overwrite(
        self, rows: DataFrame, mode: str, counts: PartitionCounts | None = None
    ) -> None:
        rows = conform(rows, self.schema)
        with clustered_for_write(rows, self.partition_by, counts) as clustered_df:
            self._write(clustered_df, mode)

    def _write(self, rows: DataFrame, mode: str) -> None:
        rows.write.options(partitionOverwriteMode=mode, **self._write_options).parquet(
            self.root,
            mode="overwrite",
            partitionBy=self.partition_by,
            compression="snappy",
        )

    def _folders(self, partitions: Iterable[object] | None = None) -> dict[str, str]:
        """Map all or the given leading partition values, as strings, to their existing folders."""
        if is_flag_set(self.spark, self._merge_pending):
            raise UnfinishedMergeError(
                f"{self.root}: wait for its merge to end, or run that again"
            )
        folders = {
            unquote(name.removeprefix(self._prefix)): f"{self.root}/{name}"
            for name in list_child_names(self.spark, self.root)
            if name.startswith(self._prefix)
        }
        if partitions is None:
            return folders
        requested_values = {
            NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return {
            value: folder
            for value, folder in folders.items()
            if value in requested_values
        }
