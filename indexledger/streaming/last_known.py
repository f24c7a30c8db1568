"""A lookup table of each index's last known quantity per ticker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from indexledger import schemas
from indexledger.operators.calendar import with_valid_session_date
from indexledger.operators.groups import join_null_safe
from indexledger.operators.holdings import HAS_TICKER, HOLDING_KEY
from indexledger.sources.partitioned import PartitionedDataset
from indexledger.sources.paths import require_replaceable
from indexledger.streaming.runner import MicroBatch, StreamSettings

# Compact the deltas once their row or file count exceeds these multiples of the base's.
_DELTA_ROWS_FACTOR = 4
_DELTA_FILES_FACTOR = 100
_LOOKUP_SCHEMA = schemas.build_schema(
    index_code=schemas.TEXT,
    ticker=schemas.TEXT,
    first_date=schemas.DATE,
    last_date=schemas.DATE,
    company=schemas.TEXT,
    quantity=schemas.LONG,
    layer=schemas.TEXT,
)


class LastKnownHoldings:
    """One row per (index, ticker) pair ever observed, stored as a base layer plus deltas.

    Every value is a minimum or maximum over dated rows. Late-arriving rows therefore cannot
    overwrite newer ones, and both ingesting rows and compacting deltas into the base are
    idempotent.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        require_replaceable(spark, root, "layer=")
        self._dataset = PartitionedDataset(spark, root, _LOOKUP_SCHEMA, ["layer"])
        self._deltas = f"{self._dataset.root}/layer=deltas"

    def read(self) -> DataFrame:
        """Read the lookup table. `is_member` flags tickers held on the index's latest date."""
        df = self._dataset.read()
        latest_dates = df.groupBy("index_code").agg(
            expr("max(last_date) AS newest_date")
        )
        return join_null_safe(
            _aggregate_last_known(df), latest_dates, ["index_code"]
        ).selectExpr("* EXCEPT (newest_date)", "last_date = newest_date AS is_member")

    def absorb(self, history: DataFrame) -> None:
        """Append snapshot rows as a delta, and compact once the deltas exceed a size threshold."""
        self._dataset.finish_merge()
        holdings = with_valid_session_date(history.filter(HAS_TICKER)).selectExpr(
            "*", "session_date AS first_date", "session_date AS last_date"
        )
        _aggregate_last_known(holdings).write.parquet(self._deltas, mode="append")
        base = self._dataset.read(["base"])
        deltas = self._dataset.read(["deltas"])
        if (
            len(deltas.inputFiles()) > _DELTA_FILES_FACTOR * len(base.inputFiles())
            or deltas.count() > _DELTA_ROWS_FACTOR * base.count()
        ):
            self._fold(deltas)

    def _fold(self, deltas: DataFrame) -> None:
        def merge_deltas(base: DataFrame) -> DataFrame:
            return _aggregate_last_known(base.unionByName(deltas)).withColumn(
                "layer", lit("base")
            )

        self._dataset.merge_partitions(["base"], merge_deltas)
        self._dataset.read([]).drop("layer").write.parquet(
            self._deltas, mode="overwrite"
        )


def _aggregate_last_known(holdings: DataFrame) -> DataFrame:
    return holdings.groupBy(*HOLDING_KEY).agg(
        expr("min(first_date) AS first_date"),
        expr("max(last_date) AS last_date"),
        expr("max(struct(last_date, company)).company AS company"),
        expr("max(struct(last_date, quantity)).quantity AS quantity"),
    )


def start_last_known(
    spark: SparkSession,
    uploads_location: str,
    lookup: LastKnownHoldings,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a stream that updates the lookup table with each batch of new snapshot files."""

    def update_lookup(batch: MicroBatch) -> None:
        lookup.absorb(batch.rows)

    return settings.start(
        settings.read(spark, uploads_location, schemas.UPLOADED_ROWS), update_lookup
    )
