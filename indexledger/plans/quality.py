"""Best-effort data quality reporting. Failures are logged and never block a write."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from indexledger import schemas
from indexledger.operators.quality import (
    DEFAULT_RULES,
    QualityRule,
    evaluate_rules,
    profile_columns,
)
from indexledger.session import create_small_df
from indexledger.sources.partitioned import PartitionedDataset

log = logging.getLogger(__name__)

_OBSERVATIONS_SCHEMA = schemas.build_schema(
    context_name=schemas.TEXT,
    session_date=schemas.DATE,
    column_name=schemas.TEXT,
    row_count=schemas.LONG,
    null_count=schemas.LONG,
    distinct_count=schemas.LONG,
)


def observations_table(spark: SparkSession, location: str) -> PartitionedDataset:
    """Return the table of column profiling metrics, partitioned by `context_name`."""
    return PartitionedDataset(spark, location, _OBSERVATIONS_SCHEMA, ["context_name"])


@dataclass(frozen=True)
class QualityCheck:
    """Data quality rules and report locations for checking refined rows before a write.

    Rule results are always logged under `context_name`. If `results_location` is set, they are
    also appended to a Parquet dataset there. If `observations_location` is set, each date's row,
    null and distinct counts are stored too.
    """

    context_name: str = "refine"
    rules: Sequence[QualityRule] = DEFAULT_RULES
    results_location: str | None = None
    observations_location: str | None = None

    def report(self, df: DataFrame) -> None:
        """Run the quality checks. Rule failures and reporting errors are logged, not raised."""
        with self._best_effort("rule outcomes"):
            self._report_rules(df)
        if self.observations_location:
            with self._best_effort("observations"):
                self._store_observations(df)

    def _report_rules(self, df: DataFrame) -> None:
        evaluated = evaluate_rules(df, self.rules)
        results = evaluated.collect()
        for name, observed, passed in results:
            level, status = (
                (logging.INFO, "passed") if passed else (logging.WARNING, "failed")
            )
            log.log(
                level, "%s: rule %s %s at %s", self.context_name, name, status, observed
            )
        if self.results_location:
            results_df = create_small_df(
                df.sparkSession, results, evaluated.schema
            ).coalesce(1)
            report_df = self._in_context(results_df).withColumn(
                "checked_at", current_timestamp()
            )
            report_df.write.parquet(self.results_location, mode="append")

    def _store_observations(self, df: DataFrame) -> None:
        """Replace this context's observations for the dates in `df`, preserving all others."""
        table = observations_table(df.sparkSession, self.observations_location)
        observations = self._in_context(profile_columns(df, ["session_date"]))
        dates = df.select("session_date").distinct()
        table.merge_partitions(
            [self.context_name],
            lambda stored: stored.join(dates, "session_date", "left_anti").unionByName(
                observations
            ),
        )

    def _in_context(self, df: DataFrame) -> DataFrame:
        return df.select(lit(self.context_name).alias("context_name"), "*")

    @contextmanager
    def _best_effort(self, report_name: str) -> Iterator[None]:
        try:
            yield
        except Exception:
            log.exception(
                "%s: could not report %s; the write goes on",
                self.context_name,
                report_name,
            )


DEFAULT_CHECK = QualityCheck()
