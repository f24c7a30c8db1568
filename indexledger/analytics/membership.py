"""Membership changes between consecutive snapshots of each index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from indexledger.operators.groups import exact_median
from indexledger.operators.holdings import (
    HAS_POSITIVE_WEIGHT,
    HAS_WEIGHT,
    HOLDING_KEY,
    SNAPSHOT_KEY,
    build_holding_runs,
    track_holdings,
)
from indexledger.session import materialize


def _membership_transitions(history: DataFrame, *value_cols: str) -> DataFrame:
    """Return one row per ticker that an index holds on a date or on its `previous_date`.

    Rows flagged `has_left` carry the values from the earlier date.
    """
    return (
        track_holdings(history, *value_cols)
        .selectExpr(
            "*", "explode(if(held_after, array(false), array(false, true))) AS has_left"
        )
        .withColumns(
            {
                "session_date": expr("if(has_left, next_date, session_date)"),
                "previous_date": expr("if(has_left, session_date, previous_date)"),
            }
        )
        .filter("session_date IS NOT NULL AND previous_date IS NOT NULL")
    )


def membership_changes(history: DataFrame) -> DataFrame:
    """Return the tickers that `joined` an index, `left` it, or `returned` after an absence."""
    change_type = (
        "CASE WHEN has_left THEN 'left' ELSE nvl2(last_held, 'returned', 'joined') END"
    )
    return (
        _membership_transitions(history, "company", "quantity")
        .filter("has_left OR NOT held_before")
        .withColumn("change_type", expr(change_type))
        .select(
            *SNAPSHOT_KEY,
            "ticker",
            "previous_date",
            "change_type",
            "company",
            "quantity",
        )
    )


def membership_spells(history: DataFrame) -> DataFrame:
    """Return the continuous membership periods of each ticker in each index."""
    return build_holding_runs(history).selectExpr(
        *HOLDING_KEY,
        "int(run_no) AS spell_no",
        "first_date",
        "last_date",
        "session_count",
        "datediff(last_date, first_date) + 1 AS calendar_days",
        "next_date IS NULL AS is_open",
    )


def turnover(history: DataFrame) -> DataFrame:
    """Compute each index's turnover since its previous snapshot; peaks indicate rebalancing."""
    abs_weight_change = (
        "if(has_left, weight_pct, abs(weight_pct - coalesce(previous_weight_pct, 0)))"
    )
    return (
        _membership_transitions(history.filter(HAS_WEIGHT), "weight_pct", "quantity")
        .groupBy(*SNAPSHOT_KEY, "previous_date")
        .agg(
            expr("count_if(NOT has_left AND NOT held_before) AS joined_count"),
            expr("count_if(has_left) AS left_count"),
            expr(
                "count_if(NOT has_left AND quantity <> previous_quantity) AS resized_count"
            ),
            expr(f"round(sum({abs_weight_change}) / 2, 4) AS turnover_pct"),
        )
    )


def split_candidates(history: DataFrame) -> DataFrame:
    """Detect likely share splits, where quantity jumps but weight is stable in most indexes.

    An index signals a split if the larger quantity is at least 1.5 times the smaller, and the
    larger weight is at most 1.25 times the smaller. `ratio` is the median new-to-old quantity
    ratio across the signalling indexes.
    """
    quantity_args = "CAST(quantity AS DECIMAL(19)), previous_quantity"
    scaled_weight_args = "round(weight_pct * 1000), round(previous_weight_pct * 1000)"
    is_split_signal = (
        f"greatest({quantity_args}) >= 1.5 * least({quantity_args}) "
        f"AND greatest({scaled_weight_args}) <= 1.25 * least({scaled_weight_args})"
    )
    event_key = ["ticker", "session_date"]
    valid_rows = history.filter(f"{HAS_POSITIVE_WEIGHT} AND quantity > 0")
    comparisons = materialize(
        track_holdings(valid_rows, "quantity", "weight_pct")
        .filter("held_before")
        .selectExpr(
            *event_key,
            f"if({is_split_signal}, quantity / previous_quantity, NULL) AS ratio",
        ),
        "split-signals",
    )
    return (
        comparisons.groupBy(*event_key)
        .agg(
            expr("count(*) AS comparing_indexes"),
            expr("count(ratio) AS signalling_indexes"),
        )
        .filter("2 * signalling_indexes > comparing_indexes")
        .join(exact_median(comparisons, event_key, "ratio", "ratio"), event_key)
    )
