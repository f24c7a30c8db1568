"""An SCD Type 2 table of holdings, with one row per change instead of a full daily snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from indexledger import schemas
from indexledger.operators.calendar import filter_sessions
from indexledger.operators.groups import join_null_safe
from indexledger.operators.holdings import HOLDING_KEY, build_holding_runs, holdings
from indexledger.sources.partitioned import PartitionedDataset

_TRACKED_COLUMNS = ("company", "sector", "quantity")
_STORED_VERSIONS_SCHEMA = schemas.build_schema(
    index_code=schemas.TEXT,
    ticker=schemas.TEXT,
    company=schemas.TEXT,
    sector=schemas.TEXT,
    quantity=schemas.LONG,
    valid_from=schemas.DATE,
    last_seen=schemas.DATE,
    valid_to=schemas.DATE,
)


def build_versions(history: DataFrame) -> DataFrame:
    """Build one version per run of consecutive index sessions in which a holding is unchanged.

    `valid_to` is the index's first session after the run, or null for a current version.
    """
    return build_holding_runs(history, *_TRACKED_COLUMNS).selectExpr(
        *HOLDING_KEY,
        "run_no AS version_no",
        *_TRACKED_COLUMNS,
        "first_date AS valid_from",
        "last_date AS last_seen",
        "next_date AS valid_to",
    )


class HoldingVersions:
    """An SCD Type 2 table of holding versions, partitioned by `valid_to`.

    A merge rewrites the current versions and adds those it closes. Older partitions are not read.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._dataset = PartitionedDataset(
            spark, root, _STORED_VERSIONS_SCHEMA, ["valid_to"]
        )

    def read(self) -> DataFrame:
        """Return all versions, valid from `valid_from` (inclusive) to `valid_to` (exclusive)."""
        return self._dataset.read().selectExpr(
            *HOLDING_KEY,
            "valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
            *_TRACKED_COLUMNS,
        )

    def rebuild(self, history: DataFrame) -> None:
        """Overwrite the table with versions built from the full history."""
        self._dataset.replace_all(build_versions(history))

    def merge(self, history: DataFrame, session_date: date) -> None:
        """Merge the snapshots for `session_date`, closing outdated versions and opening new ones.

        Indexes already merged up to that date are skipped, so the merge is idempotent.
        Historical corrections require a `rebuild`.
        """
        snapshot = holdings(filter_sessions(history, [session_date]), *_TRACKED_COLUMNS)

        def merge_snapshot(stored: DataFrame) -> DataFrame:
            updated = _apply_snapshot(stored.filter("valid_to IS NULL"), snapshot)
            return updated.unionByName(stored.filter("valid_to IS NOT NULL"))

        self._dataset.merge_partitions([None, session_date], merge_snapshot)


def _apply_snapshot(current_versions: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Apply one date's snapshots and return the retained, closed and new versions."""
    high_watermarks = current_versions.groupBy("index_code").agg(
        expr("max(last_seen) AS merged_until")
    )
    pending_indexes = (
        snapshot.selectExpr("index_code", "session_date AS merge_date")
        .distinct()
        .join(high_watermarks, "index_code", "left")
        .filter("merged_until IS NULL OR merged_until < merge_date")
    )
    candidate_versions = (
        current_versions.unionByName(snapshot, allowMissingColumns=True)
        .groupBy(*HOLDING_KEY, *_TRACKED_COLUMNS)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("valid_from", "last_seen", "session_date")
            )
        )
    )
    return (
        join_null_safe(candidate_versions, pending_indexes, ["index_code"], "left")
        .filter("valid_from IS NOT NULL OR merge_date IS NOT NULL")
        .selectExpr(
            *HOLDING_KEY,
            *_TRACKED_COLUMNS,
            "coalesce(valid_from, merge_date) AS valid_from",
            "if(session_date = merge_date, merge_date, last_seen) AS last_seen",
            "if(session_date IS NULL, merge_date, NULL) AS valid_to",
        )
    )
