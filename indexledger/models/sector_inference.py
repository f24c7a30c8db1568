"""Infer a ticker's sector from its weight changes, to impute missing labels and find suspect ones."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan,
    broadcast,
    col,
    expr,
    lag,
    log,
    rint,
    size,
    sqrt,
    when,
)

from indexledger.operators.calendar import (
    with_valid_session_date,
    session_calendar,
    session_dates,
)
from indexledger.operators.groups import most_common, with_running_sums
from indexledger.operators.holdings import (
    HAS_WEIGHT,
    HOLDING_KEY,
    holdings,
    date_ordered_window,
)
from indexledger.session import materialize

# Daily log-weight changes far above this are mostly data errors or rebalances. They are
# soft-clipped, which preserves their direction without letting them dominate the price moves.
_TYPICAL_PRICE_MOVE = 0.03
# Profiles are integer vectors scaled to this L2 norm, so they can be subtracted from sums exactly.
_PROFILE_LENGTH = 10_000


def infer_sectors(
    history: DataFrame, min_sessions: int = 40, block_cells: int = 1_000_000
) -> DataFrame:
    """Return `known_sector` and `predicted_sector` for tickers with at least `min_sessions` dates.

    Prices within a sector are correlated, so each ticker is assigned the sector whose summed
    profile has the highest cosine similarity to its own. The ticker's profile is excluded from
    that sum (leave-one-out), so its label cannot leak into its prediction.

    Each profile is one row, bounded in size by the calendar. Sector sums are broadcast in blocks
    of about `block_cells` values, which avoids shuffling ticker-sector pairs.
    """
    df = history.filter(HAS_WEIGHT)
    tickers = materialize(
        session_dates(df, ["ticker"])
        .groupBy("ticker")
        .agg(expr("count(*) AS session_count"))
        .filter(col("session_count") >= min_sessions)
        .join(
            most_common(
                with_valid_session_date(df), ["ticker"], "sector", "known_sector"
            ),
            "ticker",
            "left",
        ),
        "ticker-labels",
    )
    sessions = session_calendar(df).select("session_date", "session_no")
    moves = (
        move_profiles(df)
        .join(broadcast(sessions), "session_date")
        .groupBy("ticker")
        .agg(
            expr("collect_list(struct(session_no, move)) AS moves"),
            expr("sum(move * move) AS own_square"),
        )
    )
    profiles = materialize(tickers.join(moves, "ticker", "left"), "move-profiles")
    return tickers.join(_nearest_other_sector(profiles, block_cells), "ticker", "left")


def move_profiles(history: DataFrame) -> DataFrame:
    """Compute each ticker's daily `move`, averaged over its indexes and scaled to a fixed norm."""
    holding_window = date_ordered_window(*HOLDING_KEY)
    same_quantity = col("quantity").eqNullSafe(lag("quantity").over(holding_window))
    log_change = log("weight_pct") - log(lag("weight_pct").over(holding_window))
    l2_norm = sqrt(F.sum(expr("move * move")).over(Window.partitionBy("ticker")))
    return (
        holdings(history, "weight_pct", "quantity")
        .withColumn("move", when(same_quantity, atan(log_change / _TYPICAL_PRICE_MOVE)))
        .groupBy("ticker", "session_date")
        .agg(expr("avg(move) AS move"))
        .filter("move <> 0")
        .withColumn("move", rint(_PROFILE_LENGTH * col("move") / l2_norm).cast("long"))
    )


def _nearest_other_sector(profiles: DataFrame, block_cells: int) -> DataFrame:
    """Predict by leave-one-out nearest centroid, breaking ties by larger sector, then by name."""
    cell_counts = {"cells": size("sums") + 1}
    cumulative = with_running_sums(_centroids(profiles), [], ["sector"], cell_counts)
    centroids = materialize(
        cumulative.selectExpr("*", f"cells DIV {block_cells} AS block"), "centroids"
    )
    block_ids = [
        row.block for row in centroids.select("block").distinct().collect()
    ] or [0]
    candidates = [
        materialize(
            _nearest_in_block(profiles, centroids.filter(f"block = {block_id}")),
            "nearest",
        )
        for block_id in block_ids
    ]
    predicted_sector = expr("min(nearest).sector AS predicted_sector")
    return (
        reduce(DataFrame.unionByName, candidates)
        .groupBy("ticker")
        .agg(predicted_sector)
    )


def _centroids(profiles: DataFrame) -> DataFrame:
    """Compute each sector's size (`members`), per-session move `sums` and squared norm (`square`)."""
    labeled = profiles.withColumnRenamed("known_sector", "sector").filter(
        "sector IS NOT NULL"
    )
    dense_sql = "transform(sequence(0, last_no), at -> zeroifnull(by_session[at]))"
    sector_sums = (
        labeled.selectExpr("sector", "inline(moves)")
        .groupBy("sector", "session_no")
        .agg(expr("sum(move) AS move"))
        .groupBy("sector")
        .agg(
            expr("map_from_entries(collect_list((session_no, move))) AS by_session"),
            expr("max(session_no) AS last_no"),
            expr("sum(CAST(move AS DECIMAL(18)) * move) AS square"),
        )
    )
    return (
        labeled.groupBy("sector")
        .agg(expr("count(*) AS members"))
        .join(sector_sums, "sector", "left")
        .selectExpr(
            "sector", "members", "square", f"coalesce({dense_sql}, array()) AS sums"
        )
    )


def _nearest_in_block(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each ticker's `nearest` sector in this block, as a struct that sorts best match first."""
    block = centroids.agg(
        expr("collect_list(struct(sector, members, square, sums))")
    ).scalar()
    is_member = "int(c.sector <=> known_sector)"
    similarity = f"""zeroifnull(try_divide(
        product - {is_member} * own_square, sqrt(c.square - {is_member} * (2 * product - own_square))
    ))"""
    nearest = f"""array_min(transform(
        filter(block, c -> c.members > {is_member}),
        c -> aggregate(
            coalesce(moves, array()),
            0L,
            (product, m) -> product + m.move * zeroifnull(get(c.sums, m.session_no)),
            product -> struct(0 - {similarity}, {is_member} - c.members, c.sector AS sector)
        )
    ))"""
    return profiles.withColumn("block", block).selectExpr(
        "ticker", f"{nearest} AS nearest"
    )
