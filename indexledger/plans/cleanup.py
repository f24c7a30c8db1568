"""Jobs that migrate, validate and deduplicate raw history into typed datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from indexledger import schemas
from indexledger.functions.dates import parse_session_date
from indexledger.operators.calendar import with_valid_session_date
from indexledger.sources.loose_files import read_loose_files
from indexledger.sources.partitioned import PartitionedDataset
from indexledger.sources.paths import require_replaceable
from indexledger.sources.snapshot_store import SnapshotStore

ACCEPTED_ROWS_SCHEMA = schemas.build_schema(
    *schemas.UPLOADED_ROWS, session_date=schemas.DATE
)
QUARANTINED_ROWS_SCHEMA = schemas.build_schema(
    *schemas.UPLOADED_ROWS, reason=schemas.TEXT
)
DEDUPLICATED_ROWS_SCHEMA = schemas.build_schema(*schemas.SNAPSHOTS, copies=schemas.LONG)

# The first failed check sets the reason. NaN sorts above any number, so it fails the range check.
_REJECTION_REASON_SQL = """
    CASE
        WHEN session_date IS NULL THEN 'bad_date'
        WHEN coalesce(ticker, '') = '' THEN 'no_ticker'
        WHEN coalesce(company, '') = '' THEN 'no_company'
        WHEN coalesce(sector, '') = '' THEN 'no_sector'
        WHEN quantity IS NULL OR quantity < 0 THEN 'bad_quantity'
        WHEN weight_pct IS NULL OR weight_pct NOT BETWEEN 0 AND 100 THEN 'bad_weight'
    END
"""
# Deduplication keeps the row that sorts highest by these columns, in this order.
_DEDUP_ORDER = (
    "landed_at",
    "quantity",
    "weight_pct",
    "company",
    "sector",
    "share_class",
    "sector_weight_pct",
    "sector_cum_weight_pct",
)


def migrate(
    spark: SparkSession,
    source_root: str,
    store: SnapshotStore,
    quarantine_location: str,
    index_code: str | None = None,
) -> None:
    """Overwrite the store with the loose files under `source_root`, quarantining invalid dates."""
    df = read_loose_files(spark, source_root, index_code)
    invalid_date_rows = df.filter(parse_session_date(col("date_text")).isNull())
    _quarantine(invalid_date_rows, quarantine_location)
    store.replace_all(with_valid_session_date(df))


def validate(
    uploads: DataFrame, accepted_root: str, quarantine_location: str
) -> DataFrame:
    """Split uploads into accepted and quarantined datasets, and return the quarantined rows.

    Accepted rows are partitioned by parsed date. Quarantined rows keep their original columns
    and gain a `reason` column.
    """
    schemas.check_schema(uploads.schema, schemas.UPLOADED_ROWS, "snapshot rows")
    typed = uploads.withColumn("session_date", parse_session_date(col("date_text")))
    checked = typed.withColumn("reason", expr(_REJECTION_REASON_SQL))
    accepted = PartitionedDataset(
        uploads.sparkSession, accepted_root, ACCEPTED_ROWS_SCHEMA
    )
    accepted.replace_all(checked.filter("reason IS NULL"))
    rejected = schemas.conform(
        checked.filter("reason IS NOT NULL"), QUARANTINED_ROWS_SCHEMA
    )
    return _quarantine(rejected, quarantine_location)


def deduplicate_holdings(uploads: DataFrame) -> DataFrame:
    """Keep one source row per index, valid date and ticker, with the group's size in `copies`.

    Duplicates are rare, so rows are shuffled without map-side aggregation. Range partitioning
    lets the result be written by date without a second shuffle, while a large date can still
    span several tasks.
    """
    dedup_key = ["session_date", "index_code", "ticker"]
    return (
        with_valid_session_date(uploads.filter("ticker IS NOT NULL"))
        .repartitionByRange(*dedup_key)
        .groupBy(*dedup_key)
        .agg(F.max(struct(*_DEDUP_ORDER)).alias("survivor"), expr("count(*) AS copies"))
        .select("index_code", "session_date", "ticker", "survivor.*", "copies")
    )


def deduplicate(uploads: DataFrame, root: str) -> DataFrame:
    """Write the deduplicated history partitioned by date, and return the stored rows."""
    dataset = PartitionedDataset(uploads.sparkSession, root, DEDUPLICATED_ROWS_SCHEMA)
    dataset.replace_all(deduplicate_holdings(uploads), clustered=True)
    return dataset.read()


def _quarantine(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the quarantine dataset with the rejected rows, and read them back."""
    require_replaceable(df.sparkSession, location, "part-")
    df.write.parquet(location, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(location)
