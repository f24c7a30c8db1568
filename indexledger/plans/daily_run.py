"""The end-to-end daily pipeline: ingest pending pages, then refine and publish their dates."""

from pyspark.sql import DataFrame

from indexledger.plans.ingest import IngestReport, ingest_pages
from indexledger.plans.quality import DEFAULT_CHECK, QualityCheck
from indexledger.plans.refine import get_refresh_input_dates, refresh_dates
from indexledger.sources.published_table import PublishedTable
from indexledger.sources.snapshot_store import SnapshotStore


def daily_run(
    pages: DataFrame,
    store: SnapshotStore,
    table: PublishedTable,
    check: QualityCheck = DEFAULT_CHECK,
    strict: bool = False,
) -> IngestReport:
    """Ingest the pages as snapshots, then refine their dates against the stored history.

    Both steps are idempotent, so a run that fails at any point can be recovered by rerunning it.
    Processing is incremental: its cost does not grow with the length of the history.
    """
    report = ingest_pages(pages, store, strict)
    sessions = store.dates()
    history = store.read(get_refresh_input_dates(sessions, report.dates))
    refresh_dates(history, sessions, report.dates, table, check)
    return report
