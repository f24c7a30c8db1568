"""Sector reports: change attribution, migrations, tilts and weight correlations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lag, rint, trunc, when

from indexledger.operators.calendar import (
    date_column,
    with_valid_session_date,
    session_calendar,
    session_dates,
)
from indexledger.operators.correlation import pairwise_correlations
from indexledger.operators.groups import (
    join_null_safe,
    most_common,
    with_group_aggregates,
)
from indexledger.operators.holdings import (
    HAS_TICKER,
    HAS_WEIGHT,
    SNAPSHOT_KEY,
    aggregate_weights,
    holdings,
    date_ordered_window,
)
from indexledger.session import materialize


def change_bridge(history: DataFrame) -> DataFrame:
    """Break down sector changes between sessions by entering, leaving and continuing companies.

    The refined table shows an entry as no change and omits an exit. This report includes both, so
    opening + entered - left + continuing always equals closing.
    """
    valid_rows = history.filter("company IS NOT NULL AND sector IS NOT NULL")
    totals = valid_rows.groupBy(date_column(valid_rows), "company", "sector").agg(
        expr("coalesce(sum(quantity), 0) AS quantity")
    )
    # Each total is the closing balance of its session (except the earliest) and the opening
    # balance of the next.
    balances_expr = """stack(
        2,
        nvl2(previous_date, session_date, NULL), NULL, quantity,
        next_date, quantity, NULL
    ) AS (session_date, opening, closing)"""
    company_balances = (
        with_valid_session_date(totals)
        .join(broadcast(session_calendar(valid_rows)), "session_date")
        .selectExpr("company", "sector", balances_expr)
        .filter("session_date IS NOT NULL")
        .groupBy("session_date", "sector", "company")
        .agg(expr("max(opening) AS opening"), expr("max(closing) AS closing"))
    )
    return company_balances.groupBy("session_date", "sector").agg(
        expr("coalesce(sum(opening), 0) AS opening_quantity"),
        expr("count_if(opening IS NULL) AS entered_companies"),
        expr("sum(if(opening IS NULL, closing, 0)) AS entered_quantity"),
        expr("count_if(closing IS NULL) AS left_companies"),
        expr("sum(if(closing IS NULL, opening, 0)) AS left_quantity"),
        expr("coalesce(sum(closing - opening), 0) AS continuing_change"),
        expr("coalesce(sum(closing), 0) AS closing_quantity"),
    )


def migrations(history: DataFrame) -> DataFrame:
    """Return the dates on which a ticker's most common sector across indexes changes."""
    ticker_sectors = (
        with_valid_session_date(history.filter(HAS_TICKER))
        .select(*SNAPSHOT_KEY, "ticker", "sector")
        .distinct()
    )
    ticker_window = date_ordered_window("ticker")
    return (
        most_common(
            ticker_sectors,
            ["ticker", "session_date"],
            "sector",
            "new_sector",
            "index_count",
        )
        .select(
            "ticker",
            "session_date",
            lag("session_date").over(ticker_window).alias("previous_date"),
            lag("new_sector").over(ticker_window).alias("old_sector"),
            "new_sector",
            "index_count",
        )
        .filter("new_sector <> old_sector")
    )


def tilts(history: DataFrame) -> DataFrame:
    """Compare each index's average monthly sector weights with the mean across all indexes."""
    valid_rows = history.filter(HAS_WEIGHT)
    month_start = trunc("session_date", "month").alias("month_start")
    index_months = (
        session_dates(valid_rows, ["index_code"])
        .groupBy("index_code", month_start)
        .agg(expr("count(*) AS date_count"))
    )
    peer_counts = index_months.groupBy("month_start").agg(
        expr("count(*) AS peer_count")
    )
    weight_sums = (
        holdings(valid_rows, "weight_pct", "sector")
        .groupBy("index_code", month_start, "sector")
        .agg(expr("sum(weight_pct) AS weight"))
    )
    avg_weights = join_null_safe(
        weight_sums, index_months, ["index_code", "month_start"]
    ).selectExpr(
        "index_code", "month_start", "sector", "weight / date_count AS avg_weight_pct"
    )
    peer_sum = expr("sum(avg_weight_pct) AS peer_sum")
    with_peer_sums = with_group_aggregates(
        avg_weights, ["month_start", "sector"], peer_sum
    )
    return (
        join_null_safe(with_peer_sums, broadcast(peer_counts), ["month_start"])
        .selectExpr(*avg_weights.columns, "peer_sum / peer_count AS peer_weight_pct")
        .selectExpr("*", "try_divide(avg_weight_pct, peer_weight_pct) AS tilt")
    )


def weight_correlations(history: DataFrame, min_observations: int = 30) -> DataFrame:
    """Compute pairwise correlations of sector weight changes between consecutive index snapshots."""
    valid_rows = history.filter(f"{HAS_WEIGHT} AND sector IS NOT NULL")
    sector_window = date_ordered_window("index_code", "sector")
    is_consecutive = lag("session_date").over(sector_window) == col("previous_date")
    weight_delta = F.round(col("weight") - lag("weight").over(sector_window), 3)
    changes = (
        aggregate_weights(valid_rows, "sector")
        .join(session_calendar(valid_rows, ["index_code"]), SNAPSHOT_KEY)
        .select(
            *SNAPSHOT_KEY,
            col("sector").alias("series"),
            when(is_consecutive, rint(1000 * weight_delta)).alias("value"),
        )
        .filter("value IS NOT NULL")
    )
    changes = materialize(changes, "sector-moves")
    # Prune sectors with too few observations, since none of their pairs can reach the minimum.
    eligible_changes = with_group_aggregates(
        changes, ["series"], expr("count(*) AS move_count")
    ).filter(col("move_count") >= min_observations)
    return (
        pairwise_correlations(eligible_changes, SNAPSHOT_KEY)
        .filter(col("observation_count") >= min_observations)
        .withColumnsRenamed({"a": "sector_a", "b": "sector_b"})
    )
