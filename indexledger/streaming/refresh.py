"""Incrementally refresh the refined table as snapshot files arrive, even out of order."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from indexledger import schemas
from indexledger.operators.change import session_totals
from indexledger.plans.quality import DEFAULT_CHECK, QualityCheck
from indexledger.plans.refine import get_refresh_input_dates, refresh_dates
from indexledger.sources.loose_files import FILE_LABELS, labelled_schema
from indexledger.sources.published_table import PublishedTable
from indexledger.streaming.journal import Journal
from indexledger.streaming.runner import MicroBatch, StreamSettings

_PARTIAL_TOTALS_SCHEMA = schemas.build_schema(
    session_date=schemas.DATE,
    company=schemas.TEXT,
    sector=schemas.TEXT,
    quantity=schemas.LONG,
)


def start_refresh(
    spark: SparkSession,
    uploads_location: str,
    table: PublishedTable,
    settings: StreamSettings,
    quality_check: QualityCheck = DEFAULT_CHECK,
    labelled: bool = False,
) -> StreamingQuery:
    """Overwrite the session dates in each micro-batch, plus the next session date after each.

    Each batch is first aggregated to company totals, and dates are refined from those totals,
    so a raw file is read only once even if its date is later corrected. Set `labelled` for files
    that use the collector's column labels instead of the `UPLOADED_ROWS` schema.
    """
    if labelled:
        uploads_df = settings.read(
            spark, uploads_location, labelled_schema(FILE_LABELS)
        )
        uploads_df = uploads_df.toDF(*FILE_LABELS)
    else:
        uploads_df = settings.read(spark, uploads_location, schemas.UPLOADED_ROWS)
    totals_journal = Journal(spark, f"{settings.state}/totals", _PARTIAL_TOTALS_SCHEMA)
    table.prepare(schemas.REFINED)

    def process_batch(batch: MicroBatch) -> None:
        batch_totals_df = session_totals(batch.rows).withColumnRenamed(
            "total_quantity", "quantity"
        )
        batch_dates = totals_journal.record(batch_totals_df, batch.batch_id)
        session_dates = totals_journal.dates()
        history_df = totals_journal.read(
            get_refresh_input_dates(session_dates, batch_dates)
        )
        refresh_dates(history_df, session_dates, batch_dates, table, quality_check)

    return settings.start(uploads_df, process_batch)
