"""The refine jobs: compute company totals and changes, run quality checks, and publish.

Every job overwrites whole date partitions, so reruns are idempotent.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from indexledger.operators import calendar, change
from indexledger.operators.uploads import (
    find_conflicting_keys,
    mark_superseded,
    keep_latest_uploads,
    union_with_arrivals,
)
from indexledger.plans.quality import DEFAULT_CHECK, QualityCheck
from indexledger.session import measured, persisted
from indexledger.sources.published_table import PublishedTable


def publish(
    refined: DataFrame,
    dates: Sequence[date],
    table: PublishedTable,
    check: QualityCheck = DEFAULT_CHECK,
) -> None:
    """Run quality checks on the refined rows for `dates`, then write them even if checks fail."""
    with persisted(refined):
        check.report(refined)
        table.replace_dates(refined, dates)


def refine_latest(
    history: DataFrame,
    table: PublishedTable,
    check: QualityCheck = DEFAULT_CHECK,
    as_of: date | None = None,
) -> list[date]:
    """Publish the latest date on or before `as_of`.

    Returns a list containing that date, or an empty list if there is none.
    """
    latest_dates = calendar.latest_sessions(history, 2, as_of)
    publish(
        change.change_between(history, latest_dates), latest_dates[:1], table, check
    )
    return latest_dates[:1]


def backfill(
    history: DataFrame, table: PublishedTable, check: QualityCheck = DEFAULT_CHECK
) -> list[date]:
    """Rebuild the whole table in one job, and return its dates.

    Existing rows stay readable until the new ones are computed. Dates that are no longer in the
    history are dropped.
    """
    sessions = calendar.list_sessions(history)
    with persisted(change.change_on_dates(history, sessions, sessions)) as refined:
        check.report(refined)
        table.replace_all(refined, sessions)
    return sessions


def refresh_dates(
    history: DataFrame,
    sessions: Sequence[date],
    changed_dates: Iterable[date],
    table: PublishedTable,
    check: QualityCheck = DEFAULT_CHECK,
) -> list[date]:
    """Incrementally refresh the table after rows were added or removed for `changed_dates`.

    `sessions` holds the sorted dates of the updated history. The session after a changed date is
    also refreshed because its baseline has changed, and dates left without rows are dropped.
    Other dates are unaffected. Returns the published dates.
    """
    changed_dates = set(changed_dates)
    dates = calendar.with_following(changed_dates, sessions)
    publish(change.change_on_dates(history, dates, sessions), dates, table, check)
    table.drop_dates(changed_dates.difference(sessions))
    return dates


def get_refresh_input_dates(
    sessions: Sequence[date], changed_dates: Iterable[date]
) -> list[date]:
    """Return the history dates that `refresh_dates` needs to read."""
    return calendar.with_preceding(
        calendar.with_following(changed_dates, sessions), sessions
    )


def republish(
    uploads: DataFrame,
    reruns: DataFrame,
    table: PublishedTable,
    check: QualityCheck = DEFAULT_CHECK,
) -> list[date]:
    """Refresh the dates affected by `reruns` in a table published from `uploads`.

    Run this before merging the reruns into the raw store: the superseded rows are needed to
    identify the dates that lose rows.
    """
    combined = union_with_arrivals(uploads, reruns)
    upload_dates = calendar.session_dates(
        combined, ["object_key", "landed_at", "arrived"]
    )
    with measured(find_conflicting_keys(combined)) as conflicting_keys:
        date_statuses = (
            mark_superseded(upload_dates, conflicting_keys)
            .groupBy("session_date")
            .agg(
                expr("bool_or(NOT superseded) AS remains"),
                expr("bool_or(if(arrived, NOT superseded, superseded)) AS changed"),
            )
            .collect()
        )
        return refresh_dates(
            keep_latest_uploads(combined, conflicting_keys),
            sorted(row.session_date for row in date_statuses if row.remains),
            [row.session_date for row in date_statuses if row.changed],
            table,
            check,
        )


def to_legacy_schema(refined: DataFrame) -> DataFrame:
    """Convert to the legacy five-column schema of an initial load.

    Drops `previous_quantity` and sets `quantity_change` to a 32-bit zero.
    """
    return refined.drop("previous_quantity").withColumn("quantity_change", lit(0))
