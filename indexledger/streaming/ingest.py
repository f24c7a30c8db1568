"""Streaming ingestion that joins each day's ticker and sector views, which arrive separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from indexledger import schemas
from indexledger.operators import views
from indexledger.operators.groups import join_null_safe
from indexledger.operators.holdings import SNAPSHOT_KEY
from indexledger.plans.ingest import check_numbers
from indexledger.session import persisted
from indexledger.sources.pages import page_body_rows, small_page_batches
from indexledger.sources.snapshot_store import SnapshotStore
from indexledger.streaming.journal import Journal
from indexledger.streaming.runner import MicroBatch, StreamSettings

DEFAULT_INTERVAL = "24 hours"

_BODY_ROWS_SCHEMA = schemas.build_schema(
    view_name=schemas.TEXT,
    page_id=schemas.LONG,
    row_no=schemas.INT,
    index_code=schemas.TEXT,
    session_date=schemas.DATE,
    ticker=schemas.TEXT,
    company=schemas.TEXT,
    share_class=schemas.TEXT,
    sector=schemas.TEXT,
    quantity_text=schemas.TEXT,
    weight_text=schemas.TEXT,
    cum_weight_text=schemas.TEXT,
)


def start_page_ingest(
    spark: SparkSession,
    pages_location: str,
    store: SnapshotStore,
    settings: StreamSettings,
    strict: bool = False,
) -> StreamingQuery:
    """Start a stream that parses newly stored pages into snapshots.

    Each page is parsed once and its rows are written to the journal. Each batch then rebuilds the
    affected snapshots from all rows received for them so far, leaving other dates unchanged.
    """
    journal = Journal(spark, f"{settings.state}/body_rows", _BODY_ROWS_SCHEMA)

    def ingest_batch(batch: MicroBatch) -> None:
        body_df = page_body_rows(batch.rows)
        # Micro-batches run in the stream's cloned session, so the setting must be applied there.
        with small_page_batches(body_df.sparkSession), persisted(body_df):
            check_numbers(body_df, strict)
            journal_df = journal.read(journal.record(body_df, batch.batch_id))
        keys_df = (
            journal_df.filter(f"batch_id = {batch.batch_id}")
            .select(SNAPSHOT_KEY)
            .distinct()
        )
        store.replace_snapshots(
            views.snapshots(join_null_safe(journal_df, keys_df, SNAPSHOT_KEY))
        )

    return settings.start(
        settings.read(spark, pages_location, schemas.PAGES), ingest_batch
    )


def start_view_join(
    spark: SparkSession,
    ticker_location: str,
    sector_location: str,
    output_root: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Join the independent ticker and sector cell streams. A page's rows must arrive together.

    Each matched pair is written once, by the batch containing the later of its two rows. Unmatched
    rows are buffered in the journal indefinitely.
    """
    input_journal = Journal(spark, f"{settings.state}/body_rows", _BODY_ROWS_SCHEMA)
    output_journal = Journal(spark, output_root, schemas.SNAPSHOTS)

    def join_batch(batch: MicroBatch) -> None:
        journal_df = input_journal.read(
            input_journal.record(views.trim_footers(batch.rows), batch.batch_id)
        )
        new_df = journal_df.filter(f"batch_id = {batch.batch_id}")
        buffered_df = journal_df.filter(f"batch_id < {batch.batch_id}")
        joined_df = views.join_views(
            views.ticker_rows(new_df), views.sector_rows(journal_df)
        ).unionByName(
            views.join_views(views.ticker_rows(buffered_df), views.sector_rows(new_df))
        )
        output_journal.record(joined_df, batch.batch_id)

    cells = views.union_views(
        settings.read(spark, ticker_location, schemas.TICKER_CELLS),
        settings.read(spark, sector_location, schemas.SECTOR_CELLS),
    )
    return settings.start(cells, join_batch)


def read_joined_views(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the snapshot rows that `start_view_join` has written so far."""
    return Journal(spark, output_root, schemas.SNAPSHOTS).read().drop("batch_id")
