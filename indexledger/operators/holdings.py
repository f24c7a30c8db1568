"""Deduplicate holdings per date and track them over time. A holding is a ticker in an index."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, col, count_if, expr, lag, lead, row_number

from indexledger.operators.calendar import (
    with_valid_session_date,
    session_calendar,
    session_dates,
)

SNAPSHOT_KEY = ["index_code", "session_date"]
HOLDING_KEY = ["index_code", "ticker"]

HAS_TICKER = "ticker IS NOT NULL"
# A weight is a percentage. Null, NaN and mis-scaled weights fail these conditions.
HAS_WEIGHT = f"{HAS_TICKER} AND weight_pct BETWEEN 0 AND 100"
HAS_POSITIVE_WEIGHT = f"{HAS_WEIGHT} AND weight_pct > 0"


def date_ordered_window(*keys: str) -> WindowSpec:
    """Return a date-ordered window per key. With one row per date, the calendar bounds its size."""
    return Window.partitionBy(*keys).orderBy("session_date")


def holdings(
    history: DataFrame,
    *value_cols: str,
    also_by: Sequence[str] = (),
    by_date: bool = False,
) -> DataFrame:
    """Return one row per index, valid date and ticker, with the maximum of each of `value_cols`.

    This removes duplicates from pages captured twice. Duplicates are rare, so rows are
    repartitioned before aggregation to suit the next step: by holding by default, or with
    `by_date` into date ranges that can be written without another shuffle.
    """
    df = with_valid_session_date(history.filter(HAS_TICKER))
    if by_date:
        key = ["session_date", *HOLDING_KEY, *also_by]
        df = df.repartitionByRange(*key)
    else:
        key = [*HOLDING_KEY, "session_date", *also_by]
        df = df.repartition(*HOLDING_KEY)
    max_exprs = [expr(f"max({name}) AS {name}") for name in value_cols]
    deduplicated = (
        df.groupBy(key).agg(*max_exprs) if value_cols else df.select(key).distinct()
    )
    return deduplicated.select(*SNAPSHOT_KEY, "ticker", *also_by, *value_cols)


def aggregate_weights(history: DataFrame, group_col: str) -> DataFrame:
    """Compute the `weight` of each company or sector per snapshot, counting every ticker once."""
    tickers = holdings(history, "weight_pct", also_by=[group_col])
    return tickers.groupBy(*SNAPSHOT_KEY, group_col).agg(
        expr("sum(weight_pct) AS weight")
    )


def track_holdings(history: DataFrame, *value_cols: str) -> DataFrame:
    """Return `holdings` joined to each index's calendar, with lag and lead columns.

    `last_held` is the holding's most recent earlier date. `held_before` and `held_after` indicate
    whether the index holds it on `previous_date` and `next_date`. For each of `value_cols`,
    `previous_<column>` is the value on `previous_date`, or null. `held_dates` is a running count
    of the holding's dates.
    """
    index_calendar = session_calendar(history.filter(HAS_TICKER), ["index_code"])
    window = date_ordered_window(*HOLDING_KEY)
    tracked = (
        holdings(history, *value_cols)
        .select(
            "*",
            row_number().over(window).alias("held_dates"),
            lag("session_date").over(window).alias("last_held"),
            lead("session_date").over(window).alias("next_held"),
            *(lag(name).over(window).alias(f"last_{name}") for name in value_cols),
        )
        .join(index_calendar, SNAPSHOT_KEY)
    )
    return tracked.selectExpr(
        "*",
        "(last_held = previous_date) IS TRUE AS held_before",
        "(next_held = next_date) IS TRUE AS held_after",
        *(
            f"if(last_held = previous_date, last_{n}, NULL) AS previous_{n}"
            for n in value_cols
        ),
    )


def build_holding_runs(history: DataFrame, *state_cols: str) -> DataFrame:
    """Return one row per holding and run of consecutive index dates with unchanged `state_cols`.

    Each run has a 1-based `run_no`, a `first_date`, a `last_date` and a `session_count`.
    `next_date` is the index's first date after the run, or null.

    The global calendar can be broadcast, but the per-index calendars cannot, so rows are first
    merged using the global calendar. Only these partial runs are shuffled again, to be merged
    across dates that are missing for their index.
    """
    valid_df = history.filter(f"{HAS_TICKER} AND index_code IS NOT NULL")
    index_calendar = session_calendar(valid_df, ["index_code"])
    global_calendar = session_calendar(session_dates(valid_df, ["index_code"]))
    daily_holdings = holdings(valid_df, *state_cols).join(
        broadcast(global_calendar), "session_date"
    )
    daily_periods = daily_holdings.selectExpr(
        "*", "session_date AS last_date", "1 AS session_count"
    )
    next_dates = index_calendar.selectExpr(
        "index_code", "session_date AS last_date", "next_date"
    )
    partial_runs = (
        _merge_adjacent_periods(daily_periods, state_cols)
        .drop("next_date")
        .join(next_dates, ["index_code", "last_date"])
        .withColumnRenamed("first_date", "session_date")
    )
    return _merge_adjacent_periods(partial_runs, state_cols)


def _merge_adjacent_periods(periods: DataFrame, state_cols: Sequence[str]) -> DataFrame:
    """Merge periods with equal state where `session_date` equals the prior period's `next_date`."""
    window = date_ordered_window(*HOLDING_KEY)
    continues_run = lag("next_date").over(window).eqNullSafe(col("session_date"))
    for name in state_cols:
        continues_run &= lag(name).over(window).eqNullSafe(col(name))
    return (
        periods.withColumn("continues", continues_run)
        .withColumn("run_no", run_number(~col("continues"), *HOLDING_KEY))
        .groupBy(*HOLDING_KEY, "run_no", *state_cols)
        .agg(
            expr("min(session_date) AS first_date"),
            expr("max(last_date) AS last_date"),
            expr("sum(session_count) AS session_count"),
            expr("max_by(next_date, session_date) AS next_date"),
        )
    )


def run_number(starts_run: Column, *keys: str) -> Column:
    """Number each key's runs of consecutive dates from 1, given which rows start a new run."""
    window = date_ordered_window(*keys).rowsBetween(Window.unboundedPreceding, 0)
    return count_if(starts_run).over(window)
