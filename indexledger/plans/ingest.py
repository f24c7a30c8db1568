"""The ingest job: parse each index's ticker and sector views and store them as daily snapshots."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from indexledger.operators import views
from indexledger.session import persisted
from indexledger.sources.pages import page_body_rows, small_page_batches
from indexledger.sources.snapshot_store import SnapshotStore

log = logging.getLogger(__name__)


class UnparsableNumbersError(ValueError):
    """Raised before any data is written when a strict ingest finds unparsable numbers."""


@dataclass(frozen=True)
class IngestReport:
    """The dates written by an ingest and the count of unparsable numbers stored as null."""

    dates: list[date]
    unreadable_numbers: int


def ingest_pages(
    pages: DataFrame, store: SnapshotStore, strict: bool = False
) -> IngestReport:
    """Ingest HTML pages as one snapshot per index and date, replacing any existing snapshot."""
    with small_page_batches(pages.sparkSession):
        return _ingest(page_body_rows(pages), store, strict)


def ingest_cells(
    ticker_cells: DataFrame,
    sector_cells: DataFrame,
    store: SnapshotStore,
    strict: bool = False,
) -> IngestReport:
    """Ingest raw cell text as one snapshot per index and date, replacing any existing snapshot."""
    return _ingest(
        views.trim_footers(views.union_views(ticker_cells, sector_cells)), store, strict
    )


def check_numbers(body_rows: DataFrame, strict: bool) -> int:
    """Count and log unparsable numbers in body rows. In strict mode, raise if there are any."""
    unparsable = views.find_unparsable_numbers(body_rows)
    count = unparsable.count()
    if count and strict:
        raise UnparsableNumbersError(
            f"{count} numbers are unreadable, for example {unparsable.first().asDict()}"
        )
    log.log(
        logging.WARNING if count else logging.INFO, "%d numbers are unreadable", count
    )
    return count


def _ingest(body_rows: DataFrame, store: SnapshotStore, strict: bool) -> IngestReport:
    with persisted(body_rows):
        unparsable_count = check_numbers(body_rows, strict)
        return IngestReport(
            store.replace_snapshots(views.snapshots(body_rows)), unparsable_count
        )
