"""The raw store of typed snapshots, one per index and date."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, trunc, when

from indexledger import schemas
from indexledger.operators.calendar import filter_sessions
from indexledger.operators.groups import join_null_safe
from indexledger.operators.holdings import SNAPSHOT_KEY
from indexledger.session import persisted
from indexledger.sources.month_manifest import MergedMonth, MonthManifest
from indexledger.sources.partitioned import PartitionedDataset, clustered_for_write
from indexledger.sources.paths import list_child_names

# The refine step compares the two latest dates, so their months are excluded from compaction.
_OPEN_DATES = 2


class SnapshotStore(PartitionedDataset):
    """Snapshots stored in daily partitions and compacted monthly datasets, read as one history.

    All indexes share a date's files, because a partition per index and day would hold only about
    a hundred rows. Rewriting a date after its month was compacted creates a new daily partition,
    which takes precedence over that date's rows in the monthly dataset.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, schemas.SNAPSHOTS)
        self._manifest = MonthManifest(spark, self.root)

    def read(self, partitions: Iterable[date] | None = None) -> DataFrame:
        """Read the given dates (all by default) from the daily and monthly datasets."""
        compacted = self._merged_dates()
        if not compacted:
            return super().read(partitions)
        requested_dates = (
            {*super().dates(), *compacted} if partitions is None else set(partitions)
        )
        daily_df = super().read(requested_dates.difference(compacted))
        compacted_dates = sorted(requested_dates.intersection(compacted))
        if not compacted_dates:
            return daily_df
        monthly_df = self.spark.read.schema(self.schema).parquet(
            *{compacted[day] for day in compacted_dates}
        )
        return daily_df.unionByName(filter_sessions(monthly_df, compacted_dates))

    def dates(self) -> list[date]:
        """Return the stored dates in ascending order without reading any data files."""
        return sorted({*super().dates(), *self._merged_dates()})

    def read_newest(self, count: int, as_of: date | None = None) -> DataFrame:
        """Read the latest `count` dates on or before `as_of`."""
        return self.read(
            [day for day in self.dates() if day <= (as_of or date.max)][-count:]
        )

    def replace_snapshots(self, snapshots: DataFrame) -> list[date]:
        """Upsert whole snapshots by index and date, and return the affected dates.

        Only keys present in the input are replaced. A collection run with no rows for an index,
        for example because one of its views was missing, leaves the existing snapshot intact.
        """
        keys_df = snapshots.select(SNAPSHOT_KEY).distinct()

        def upsert(existing_df: DataFrame) -> DataFrame:
            return join_null_safe(
                existing_df, keys_df, SNAPSHOT_KEY, "left_anti"
            ).unionByName(snapshots)

        with persisted(snapshots):
            counts = self.count_partitions(snapshots)
            self.merge_partitions(list(counts), upsert, counts)
        return sorted(counts)

    def compact(self) -> list[date]:
        """Compact each closed month into one dataset, in one job, and return their start dates.

        A month is closed if it ends before the second-latest date. Readers switch from the daily
        to the monthly datasets atomically, so an interrupted run has no visible effect and is
        safe to retry. Afterwards, `superseded_folders` lists the compacted daily folders.
        """
        self.finish_merge()
        sessions = self.dates()
        compacted = self._merged_dates()
        cutoff = (
            _month_start(sessions[-_OPEN_DATES])
            if len(sessions) >= _OPEN_DATES
            else date.min
        )
        pending_months = sorted(
            {
                _month_start(day)
                for day in sessions
                if day < cutoff and day not in compacted
            }
        )
        if not pending_months:
            return []
        days = [day for day in sessions if _month_start(day) in pending_months]
        months = self._manifest.read()
        folder = self._manifest.next_folder()
        for month in pending_months:
            files = {
                str(day): self._daily_files(day)
                for day in days
                if _month_start(day) == month
            }
            months[str(month)] = MergedMonth(f"{folder}/month={month}", files)
        df = self.read(days).withColumn("month", trunc("session_date", "month"))
        with clustered_for_write(df, ["month"]) as clustered_df:
            # Sort by date so that single-date reads can skip the rest of the month.
            sorted_df = clustered_df.sortWithinPartitions("month", "session_date")
            sorted_df.write.parquet(f"{self.root}/{folder}", "error", "month", "snappy")
        self._manifest.commit(folder, months)
        return pending_months

    def superseded_folders(self) -> list[str]:
        """Return the compacted daily folders, which are no longer read and are safe to delete."""
        return sorted(self._folders(self._merged_dates()).values())

    def describe_datasets(self) -> DataFrame:
        """Return each dataset's `period_start`, `period` (month or day) and summary statistics."""
        is_compacted = col("session_date").isin(list(self._merged_dates()))
        start = when(is_compacted, trunc("session_date", "month")).otherwise(
            col("session_date")
        )
        period = when(is_compacted, "month").otherwise("day")
        return (
            self.read()
            .groupBy(SNAPSHOT_KEY)
            .agg(expr("count(*) AS row_count"), expr("sum(quantity) AS quantity"))
            .groupBy(start.alias("period_start"), period.alias("period"))
            .agg(
                expr("count(DISTINCT session_date) AS session_count"),
                expr("sum(row_count) AS row_count"),
                expr("count(DISTINCT index_code) AS index_count"),
                expr("sum(quantity) AS total_quantity"),
            )
        )

    def _merged_dates(self) -> dict[date, str]:
        """Map each date that is read from a monthly dataset to that dataset's path."""
        months = self._manifest.read().values()
        daily_folders = self._folders() if months else {}
        return {
            date.fromisoformat(day): f"{self.root}/{month.folder}"
            for month in months
            for day, files in month.files.items()
            if day not in daily_folders or set(self._daily_files(day)).issubset(files)
        }

    def _daily_files(self, day: date | str) -> list[str]:
        """Return the data file names in a daily partition. Names are unique across writes."""
        names = list_child_names(self.spark, f"{self.root}/session_date={day}")
        return sorted(name for name in names if not name.startswith(("_", ".")))


def _month_start(day: date) -> date:
    return day.replace(day=1)
