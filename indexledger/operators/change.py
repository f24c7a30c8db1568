"""Refine step: sum a measure per key and date, and compare it with the previous session.

The same rules apply to a single date and to the full history:

* The baseline is the previous date in the history, not the last date on which the key appeared.
* An empty company is treated as null. Null keys are grouped, but never match their baseline.
* A key without a baseline has a change of 0, and a key that is no longer present has no row.
* A null total with a baseline has a null change.

Rows are partially aggregated before the shuffle, so a skewed key costs no more than any other.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, lag, lit, when

from indexledger.operators import calendar

REFINED_KEYS = ("company", "sector")
REFINED_MEASURES = ("total_quantity", "previous_quantity", "quantity_change")


def change_or_zero(total: Column, previous: Column) -> Column:
    """Return the difference from the baseline, or 0 if the baseline is null."""
    return when(previous.isNotNull(), total - previous).otherwise(0)


def session_totals(
    history: DataFrame, keys: Sequence[str] = REFINED_KEYS, measure: str = "quantity"
) -> DataFrame:
    """Sum `measure` per valid date and key, as `total_<measure>`."""
    total_col = f"total_{measure}"
    grouped = history.groupBy(calendar.date_column(history), *_group_keys(keys))
    totals = grouped.agg(F.sum(measure).alias(total_col))
    return calendar.with_valid_session_date(totals).select(
        "session_date", *keys, total_col
    )


def change_history(
    history: DataFrame,
    keys: Sequence[str] = REFINED_KEYS,
    measure: str = "quantity",
    date_column: str | None = None,
) -> DataFrame:
    """Compute changes for all dates at once, with the same result as one run per date.

    Works on any table with a date column; set `date_column` if it is not a snapshot history. The
    result has `session_date`, the keys, `total_<measure>`, `previous_<measure>` and
    `<measure>_change`.
    """
    if date_column is not None:
        history = history.withColumn("session_date", col(date_column).cast("date"))
    calendar_df = calendar.session_calendar(history).select(
        "session_date", "previous_date"
    )
    return _with_changes(
        session_totals(history, keys, measure), calendar_df, keys, measure
    )


def change_on_dates(
    history: DataFrame, dates: Sequence[date], sessions: Sequence[date]
) -> DataFrame:
    """Compute changes for `dates`, reading only them and their baselines in sorted `sessions`."""
    required_dates = calendar.with_preceding(dates, sessions)
    totals = session_totals(calendar.filter_sessions(history, required_dates))
    calendar_df = calendar.build_calendar(history.sparkSession, required_dates)
    return calendar.filter_sessions(
        _with_changes(totals, calendar_df, REFINED_KEYS, "quantity"), dates
    )


def change_between(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compare the first of `dates` with the second, if there is one, in a single shuffle."""
    df = calendar.with_valid_session_date(calendar.filter_sessions(history, dates))
    refined_date = lit(dates[0].isoformat() if dates else None).cast("date")
    return compare_with_baseline(df.withColumn("refined_date", refined_date))


def latest_change(history: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute changes for the latest date, ignoring rows dated after `as_of`."""
    return change_between(history, calendar.latest_sessions(history, 2, as_of))


def latest_change_per_index(history: DataFrame) -> DataFrame:
    """Compute changes for each index independently, using its two latest dates."""
    comparison_dates = (
        calendar.session_calendar(history, ["index_code"])
        .filter("recency = 1")
        .selectExpr(
            "index_code",
            "session_date AS refined_date",
            "previous_date",
            "explode(array(session_date, previous_date)) AS session_date",
        )
    )
    df = calendar.filter_index_sessions(history, comparison_dates)
    return compare_with_baseline(df, by=["index_code", "previous_date"]).select(
        "index_code", "session_date", "previous_date", *REFINED_KEYS, *REFINED_MEASURES
    )


def compare_with_baseline(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute totals and changes for rows that already have a `refined_date`.

    Rows dated on their `refined_date` count toward the totals, and all others toward the baseline.
    The `by` columns identify independent runs and are appended after the refined columns.
    """
    totals = df.groupBy("refined_date", *by, *_group_keys(REFINED_KEYS)).agg(
        expr("bool_or(session_date = refined_date) AS is_present"),
        expr(
            "sum(quantity) FILTER (WHERE session_date = refined_date) AS total_quantity"
        ),
        expr("sum(quantity) FILTER (WHERE session_date <> refined_date) AS baseline"),
    )
    previous = when(_all_keys_not_null(REFINED_KEYS), col("baseline"))
    return totals.filter("is_present").select(
        col("refined_date").alias("session_date"),
        *REFINED_KEYS,
        "total_quantity",
        previous.alias("previous_quantity"),
        change_or_zero(col("total_quantity"), previous).alias("quantity_change"),
        *by,
    )


def _with_changes(
    totals: DataFrame, calendar_df: DataFrame, keys: Sequence[str], measure: str
) -> DataFrame:
    totals = totals.join(broadcast(calendar_df), "session_date")
    # Each key has one total per date, so the session count bounds the window partition size.
    window = Window.partitionBy(*keys).orderBy("session_date")
    total = col(f"total_{measure}")
    is_consecutive = lag("session_date").over(window) == col("previous_date")
    baseline = when(is_consecutive & _all_keys_not_null(keys), lag(total).over(window))
    previous_col = f"previous_{measure}"
    return totals.select(
        "session_date", *keys, total, baseline.alias(previous_col)
    ).withColumn(f"{measure}_change", change_or_zero(total, col(previous_col)))


def _group_keys(keys: Sequence[str]) -> list[Column]:
    """Build grouping keys, treating an empty company as null since both share a partition path."""
    return [
        expr("nullif(company, '') AS company") if k == "company" else col(k)
        for k in keys
    ]


def _all_keys_not_null(keys: Sequence[str]) -> Column:
    condition = lit(True)
    for key in keys:
        condition &= isnotnull(key)
    return condition
