"""Temporary outputs in shared scratch space, for running jobs without modifying real datasets."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from indexledger.session import new_scratch_path
from indexledger.sources.published_table import BY_DATE, PublishedTable
from indexledger.sources.snapshot_store import SnapshotStore


def create_scratch_store(spark: SparkSession) -> SnapshotStore:
    """Return an empty snapshot store at a new scratch path."""
    return SnapshotStore(spark, new_scratch_path(spark, "snapshots"))


def create_scratch_table(
    spark: SparkSession, partition_by: Sequence[str] = BY_DATE
) -> PublishedTable:
    """Return a handle to a not-yet-created refined table, named after its scratch directory."""
    location = new_scratch_path(spark, "refined")
    table_name = location.rpartition("/")[2].replace("-", "_")
    return PublishedTable(spark, table_name, location, partition_by)
