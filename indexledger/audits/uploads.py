"""Upload audits: notification reconciliation, late arrivals and rerun differences."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from indexledger.operators.calendar import with_valid_session_date, session_calendar
from indexledger.operators.groups import join_null_safe
from indexledger.operators.holdings import HAS_TICKER, SNAPSHOT_KEY
from indexledger.operators.trigger_runs import get_latest_runs
from indexledger.operators.uploads import (
    with_arrival_flag,
    keep_latest_uploads,
    union_with_arrivals,
)

_UPLOAD_STATUS = """
    CASE
        WHEN NOT endswith(object_key, '.parquet') THEN 'foreign'
        WHEN last_removed >= coalesce(last_created, last_removed) THEN 'removed'
        WHEN uploads = 0 THEN 'no_rows'
        WHEN created_events < uploads THEN 'missed_trigger'
        WHEN created_events > uploads THEN 'extra_trigger'
        ELSE 'ok'
    END
"""
_TRIGGER_STATUS = """
    CASE
        WHEN run_at IS NULL THEN 'never_refined'
        WHEN last_landed > run_at THEN 'incomplete'
        WHEN NOT baseline_date <=> previous_date THEN 'wrong_baseline'
        WHEN baseline_last_landed > run_at THEN 'incomplete_baseline'
        ELSE 'ok'
    END
"""
_RERUN_CHANGE_TYPE = """
    CASE
        WHEN old_rows = 0 THEN 'added'
        WHEN new_rows = 0 THEN 'removed'
        WHEN NOT old_quantity <=> new_quantity THEN 'quantity'
        WHEN old_rows <> new_rows THEN 'copies'
    END
"""


def reconcile_events(events: DataFrame, uploads: DataFrame) -> DataFrame:
    """Reconcile notifications with uploads to find missed triggers and triggers without data."""
    files = uploads.groupBy("object_key", "landed_at").agg(
        expr("count(*) AS upload_rows")
    )
    distinct_events = events.select(
        "object_key", "event_id", "event_name", "event_time"
    ).distinct()
    return (
        files.unionByName(distinct_events, allowMissingColumns=True)
        .filter("object_key IS NOT NULL")
        .groupBy("object_key")
        .agg(
            expr("count_if(event_name = 'created') AS created_events"),
            expr("count_if(event_name = 'removed') AS removed_events"),
            expr("count(landed_at) AS uploads"),
            expr("coalesce(sum(upload_rows), 0) AS row_count"),
            expr(
                "max(event_time) FILTER (WHERE event_name = 'created') AS last_created"
            ),
            expr(
                "max(event_time) FILTER (WHERE event_name = 'removed') AS last_removed"
            ),
        )
        .withColumn("status", expr(_UPLOAD_STATUS))
        .drop("last_created", "last_removed")
    )


def late_files(uploads: DataFrame) -> DataFrame:
    """Find files that did not land on their session date, are misnamed, or landed out of order.

    A file that landed after a newer date's is `overtaken`: refining only the latest date skips it.
    """
    files = with_valid_session_date(
        uploads.groupBy("object_key", "index_code", "date_text", "landed_at").agg(
            expr("count(*) AS row_count")
        )
    )
    later_dates_window = (
        Window.partitionBy("index_code")
        .orderBy(desc("session_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_newer_arrivals = files.groupBy(*SNAPSHOT_KEY).agg(
        F.min(F.min("landed_at")).over(later_dates_window).alias("overtaken_at")
    )
    return (
        files.join(first_newer_arrivals, SNAPSHOT_KEY)
        .selectExpr(
            "object_key",
            *SNAPSHOT_KEY,
            "landed_at",
            "row_count",
            "datediff(date(landed_at), session_date) AS delay_days",
            "NOT endswith(object_key, date_text || '.parquet') AS misnamed",
            "(overtaken_at < landed_at) IS TRUE AS overtaken",
        )
        .filter("misnamed OR overtaken OR delay_days <> 0")
    )


def trigger_staleness(events: DataFrame, uploads: DataFrame) -> DataFrame:
    """Check, per date, whether notification-triggered refinement alone matches a backfill.

    Any `status` other than `ok` means the date needs a refresh: no run saw it as the latest date,
    or its last run preceded the arrival of some of its rows or some or all of the previous date's.
    """
    last_arrivals = with_valid_session_date(
        uploads.groupBy("date_text").agg(expr("max(landed_at) AS last_landed"))
    )
    baselines = last_arrivals.selectExpr(
        "session_date AS baseline_date", "last_landed AS baseline_last_landed"
    )
    runs = get_latest_runs(events, uploads).withColumnRenamed(
        "refined_date", "session_date"
    )
    return (
        last_arrivals.join(session_calendar(uploads), "session_date")
        .join(runs, "session_date", "left")
        .join(baselines, "baseline_date", "left")
        .withColumn("status", expr(_TRIGGER_STATUS))
        .select(
            "session_date",
            "previous_date",
            "baseline_date",
            "last_landed",
            "run_at",
            "status",
        )
    )


def rerun_differences(uploads: DataFrame, reruns: DataFrame) -> DataFrame:
    """Return the per-ticker differences between each file's latest rerun and its stored rows."""
    stored_rows = join_null_safe(
        uploads, reruns.select("object_key").distinct(), ["object_key"]
    )
    return (
        union_with_arrivals(
            stored_rows, keep_latest_uploads(with_arrival_flag(reruns, arrived=True))
        )
        .filter(HAS_TICKER)
        .groupBy("object_key", "ticker")
        .agg(
            expr("count_if(NOT arrived) AS old_rows"),
            expr("count_if(arrived) AS new_rows"),
            expr("max(quantity) FILTER (WHERE NOT arrived) AS old_quantity"),
            expr("max(quantity) FILTER (WHERE arrived) AS new_quantity"),
        )
        .selectExpr(
            "object_key",
            "ticker",
            f"{_RERUN_CHANGE_TYPE} AS change_type",
            "* EXCEPT (object_key, ticker)",
        )
        .filter("change_type IS NOT NULL")
    )
