"""Session calendar utilities. A session is a distinct date in the history.

A history has either a typed `session_date` column or the raw uploaded `date_text` column. All
functions here accept both. Date strings are grouped and filtered as is and parsed as late as
possible, so that filters are pushed down to the Parquet scan and few values need parsing.

A history has at most one session per day, regardless of its size, so a calendar is small enough
to aggregate into one row, broadcast, or collect to the driver.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, explode, expr

from indexledger.functions.dates import date_as_text, parse_session_date
from indexledger.operators.groups import join_null_safe
from indexledger.schemas import DATE, build_schema
from indexledger.session import materialize, create_small_df


def date_column(df: DataFrame) -> str:
    """Return the name of the date column in `df`."""
    return "session_date" if "session_date" in df.columns else "date_text"


def with_valid_session_date(df: DataFrame) -> DataFrame:
    """Return the rows with a valid date, parsing it into `session_date` if needed."""
    if date_column(df) == "date_text":
        # The explode blocks pushdown of the null filter, which would parse each string twice.
        parsed = array(parse_session_date(col("date_text")))
        df = df.withColumn("session_date", explode(parsed))
    return df.filter("session_date IS NOT NULL")


def stamp_session(df: DataFrame, day: date | None = None) -> DataFrame:
    """Set `session_date` to `day` on all rows. Defaults to today, evaluated once at call time."""
    return df.withColumn("session_date", expr(f"DATE '{day or date.today()}'"))


def session_dates(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct valid dates, overall or per `by` group."""
    return with_valid_session_date(df.select(*by, date_column(df)).distinct())


def session_calendar(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per session with its position and adjacent dates, overall or per `by` group.

    `session_no` starts at 0 for the oldest session, and `recency` starts at 1 for the latest.
    `previous_date` is null for the first session and `next_date` is null for the last.
    """
    return (
        session_dates(df, by)
        .groupBy(*by)
        .agg(expr("sort_array(collect_list(session_date)) AS dates"))
        .selectExpr("*", "posexplode(dates) AS (session_no, session_date)")
        .selectExpr(
            *by,
            "session_date",
            "session_no",
            "size(dates) - session_no AS recency",
            "get(dates, session_no - 1) AS previous_date",
            "get(dates, session_no + 1) AS next_date",
        )
    )


def build_calendar(spark: SparkSession, sessions: Sequence[date]) -> DataFrame:
    """Pair each of the sorted `sessions` with its `previous_date`, without another scan."""
    date_pairs = pairwise([None, *sessions])
    return create_small_df(
        spark, date_pairs, build_schema(previous_date=DATE, session_date=DATE)
    )


def list_sessions(df: DataFrame) -> list[date]:
    """Return all session dates in ascending order."""
    return sorted(row.session_date for row in session_dates(df).collect())


def latest_sessions(df: DataFrame, count: int, as_of: date | None = None) -> list[date]:
    """Return the latest `count` session dates on or before `as_of`, in descending order."""
    dates = session_dates(df)
    if as_of is not None:
        dates = dates.filter(f"session_date <= DATE '{as_of}'")
    return [row.session_date for row in dates.orderBy(desc("session_date")).take(count)]


def filter_sessions(df: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Filter to `dates` with a literal predicate that prunes partitions and row groups."""
    column = date_column(df)
    literals = [
        f"DATE '{day}'" if column == "session_date" else f"'{date_as_text(day)}'"
        for day in dates
    ]
    return df.filter(f"{column} IN ({', '.join(literals)})" if literals else "false")


def filter_before_session(df: DataFrame, day: date) -> DataFrame:
    """Return the rows dated strictly before `day`."""
    return with_valid_session_date(df).filter(f"session_date < DATE '{day}'")


def filter_index_sessions(df: DataFrame, index_sessions: DataFrame) -> DataFrame:
    """Keep rows matching `index_sessions` on `index_code` and `session_date`, adding its columns.

    `index_sessions` is materialized first. Its dates then prune the scan and its size determines
    whether it is broadcast, which avoids shuffling the history only to discard most of it.
    """
    index_sessions = materialize(index_sessions, "index-sessions")
    candidates = with_valid_session_date(
        filter_sessions(df, list_sessions(index_sessions))
    )
    return join_null_safe(candidates, index_sessions, ["index_code", "session_date"])


def latest_snapshots(df: DataFrame) -> DataFrame:
    """Return the rows from each index's latest date."""
    latest_date = expr("max(session_date) AS session_date")
    per_index = session_dates(df, ["index_code"]).groupBy("index_code")
    return filter_index_sessions(df, per_index.agg(latest_date))


def forward_fill_snapshots(df: DataFrame, day: date) -> DataFrame:
    """Forward-fill each index's latest snapshot as of `day`; `collected_on` is its source date."""
    latest = latest_snapshots(
        with_valid_session_date(df).filter(f"session_date <= DATE '{day}'")
    )
    return stamp_session(latest.withColumn("collected_on", col("session_date")), day)


def with_preceding(dates: Iterable[date], sessions: Sequence[date]) -> list[date]:
    """Return sessions in `dates` plus the one before each date. `sessions` must be sorted."""
    spans = (
        sessions[max(bisect_left(sessions, day) - 1, 0) : bisect_right(sessions, day)]
        for day in dates
    )
    return sorted({day for span in spans for day in span})


def with_following(dates: Iterable[date], sessions: Sequence[date]) -> list[date]:
    """Return sessions in `dates` plus the one after each date. `sessions` must be sorted."""
    spans = (
        sessions[bisect_left(sessions, day) : bisect_right(sessions, day) + 1]
        for day in dates
    )
    return sorted({day for span in spans for day in span})
