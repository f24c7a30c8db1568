"""Derive refine runs from upload notifications.

Each `created` notification represents a run that reads the rows landed by that time and refines
the latest date among them. For each date, the latest run supersedes earlier ones.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, least, to_date, when

from indexledger.operators.calendar import with_valid_session_date


def get_latest_runs(events: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the latest run for each date, with `refined_date`, `run_at` and `baseline_date`.

    Apart from the two inputs, every DataFrame has at most a few rows per calendar day, which
    bounds the broadcasts and the one unpartitioned window that Spark will warn about.
    """
    first_arrivals = with_valid_session_date(
        uploads.groupBy("date_text").agg(expr("min(landed_at) AS first_landed"))
    )
    later_dates_window = Window.orderBy(desc("session_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # A date is the latest from when it first lands until any later date lands.
    was_latest = expr("overtaken_at IS NULL OR first_landed < overtaken_at")
    sessions = first_arrivals.withColumn(
        "overtaken_at", F.min("first_landed").over(later_dates_window)
    ).withColumn(
        "next_newest",
        F.min(when(was_latest, col("session_date"))).over(later_dates_window),
    )

    # Explode those periods into days to turn the range join into an equi-join.
    periods = sessions.filter(was_latest).selectExpr(
        "session_date AS refined_date",
        "first_landed",
        "overtaken_at",
        "explode(sequence(date(first_landed), date(coalesce(overtaken_at, first_landed)))) AS day",
    )
    last_day = first_arrivals.agg(
        expr("date(max_by(first_landed, session_date))")
    ).scalar()
    runs = (
        events.filter("event_name = 'created'")
        .select("event_time", least(to_date("event_time"), last_day).alias("day"))
        .join(broadcast(periods), "day")
        .filter(
            "first_landed <= event_time AND (overtaken_at IS NULL OR event_time < overtaken_at)"
        )
        .groupBy("refined_date")
        .agg(expr("max(event_time) AS run_at"))
    )

    # The previous latest date has already landed, so the baseline cannot be older than that date.
    baseline_candidates = sessions.selectExpr(
        "next_newest AS refined_date", "session_date", "first_landed"
    )
    return (
        runs.join(broadcast(baseline_candidates), "refined_date", "left")
        .groupBy("refined_date", "run_at")
        .agg(
            expr(
                "max(session_date) FILTER (WHERE first_landed <= run_at) AS baseline_date"
            )
        )
    )
