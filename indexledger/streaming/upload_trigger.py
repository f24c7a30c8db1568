"""Event-driven refinement: each upload event refines the latest date stored as of that event.

A run reads only the rows that had landed by its event time, and supersedes earlier runs for the
same date. Instead of refining once per event, each micro-batch selects the latest run per date
and refines those in a single pass.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from indexledger import schemas
from indexledger.operators.calendar import with_valid_session_date, filter_sessions
from indexledger.operators.change import compare_with_baseline
from indexledger.operators.trigger_runs import get_latest_runs
from indexledger.plans.quality import DEFAULT_CHECK, QualityCheck
from indexledger.plans.refine import publish
from indexledger.session import create_small_df
from indexledger.sources.published_table import PublishedTable
from indexledger.streaming.landings import LandingIndex
from indexledger.streaming.runner import MicroBatch, StreamSettings

TRIGGERED_ROWS_SCHEMA = schemas.build_schema(*schemas.REFINED, run_at=schemas.TIME)
_RUN_INPUT_DATES_SCHEMA = schemas.build_schema(
    session_date=schemas.DATE, refined_date=schemas.DATE, run_at=schemas.TIME
)


def start_upload_trigger(
    spark: SparkSession,
    events_location: str,
    uploads_location: str,
    table: PublishedTable,
    settings: StreamSettings,
    quality_check: QualityCheck = DEFAULT_CHECK,
    labelled: bool = False,
) -> StreamingQuery:
    """Consume upload events and publish a date whenever there is a newer run for it.

    Each batch reads new files and the files for the dates it refines. For `labelled` files,
    see `LandingIndex`.
    """
    events_df = settings.read(spark, events_location, schemas.UPLOAD_EVENTS)
    landing_index = LandingIndex(
        spark, uploads_location, f"{settings.state}/landings", labelled
    )
    table.prepare(TRIGGERED_ROWS_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.rows.filter("event_name = 'created'").isEmpty():
            refine_for_events(batch.rows, landing_index, table, quality_check)

    return settings.start(events_df, process_batch)


def refine_for_events(
    events_df: DataFrame,
    landing_index: LandingIndex,
    table: PublishedTable,
    quality_check: QualityCheck = DEFAULT_CHECK,
) -> None:
    """Publish the runs triggered by these events if they are newer than the published runs.

    At most one run is kept per date, so the number of dates bounds what is collected and broadcast.
    """
    landings_df = landing_index.update()
    runs = get_latest_runs(events_df, landings_df).collect()
    published_df = filter_sessions(table.read(), [run.refined_date for run in runs])
    last_run_at = dict(
        published_df.groupBy("session_date").agg(F.max("run_at")).collect()
    )
    new_runs = [
        run
        for run in runs
        if run.run_at > last_run_at.get(run.refined_date, datetime.min)
    ]
    if not new_runs:
        return
    run_inputs = [
        (day, run.refined_date, run.run_at)
        for run in new_runs
        for day in (run.refined_date, run.baseline_date)
        if day is not None
    ]
    as_of_df = (
        with_valid_session_date(
            landing_index.read_dates(
                landings_df, sorted({day for day, *_ in run_inputs})
            )
        )
        .join(
            broadcast(
                create_small_df(table.spark, run_inputs, _RUN_INPUT_DATES_SCHEMA)
            ),
            "session_date",
        )
        .filter("landed_at <= run_at")
    )
    dates = sorted(run.refined_date for run in new_runs)
    publish(compare_with_baseline(as_of_df, by=["run_at"]), dates, table, quality_check)
