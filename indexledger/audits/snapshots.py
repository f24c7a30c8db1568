"""Snapshot history audits: date coverage, duplicates, company names and weights."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lag,
    lead,
    row_number,
    struct,
)

from indexledger.functions.names import name_key
from indexledger.operators.calendar import (
    date_column,
    with_valid_session_date,
    session_calendar,
    session_dates,
)
from indexledger.operators.groups import with_group_aggregates
from indexledger.operators.holdings import SNAPSHOT_KEY, date_ordered_window

# Weights are published with three decimals, so these tolerances allow for rounding error in sums.
INDEX_WEIGHT_RANGE = (99.9, 100.1)
SECTOR_WEIGHT_TOLERANCE = 0.0105


def session_overview(history: DataFrame) -> DataFrame:
    """List each session date with its adjacent dates, gap in days, and row and index counts."""
    daily_counts = history.groupBy(date_column(history)).agg(
        expr("count(*) AS row_count"), expr("count(DISTINCT index_code) AS index_count")
    )
    return (
        with_valid_session_date(daily_counts)
        .join(broadcast(session_calendar(history)), "session_date")
        .selectExpr(
            "session_date",
            "previous_date",
            "next_date",
            "datediff(session_date, previous_date) AS gap_days",
            "recency",
            "weekday(session_date) >= 5 AS is_weekend",
            "row_count",
            "index_count",
        )
    )


def missing_snapshots(history: DataFrame) -> DataFrame:
    """Find the session ranges missing since each index's first snapshot, for re-collection."""
    sessions = session_calendar(history)
    latest_date = sessions.filter("recency = 1").select("session_date").scalar()
    next_snapshot = lead(struct("session_date", "previous_date", "recency"))
    return (
        session_dates(history, ["index_code"])
        .join(broadcast(sessions), "session_date")
        .withColumn("resumed", next_snapshot.over(date_ordered_window("index_code")))
        .select(
            "index_code",
            col("next_date").alias("gap_start"),
            coalesce("resumed.previous_date", latest_date).alias("gap_end"),
            expr(
                "bigint(recency - coalesce(resumed.recency, 0) - 1) AS missed_sessions"
            ),
            col("session_date").alias("last_seen"),
            col("resumed.session_date").alias("resumed_on"),
        )
        .filter("missed_sessions > 0")
    )


def stale_snapshots(history: DataFrame) -> DataFrame:
    """Find snapshots unchanged from the index's previous one, e.g. after a weekend collection.

    Contents are compared exactly, entry by entry: two snapshots are equal if they have the same
    entry count and every entry in the later one was last seen in the earlier one.
    """
    entry_cols = ["index_code", "ticker", "quantity", "weight_pct"]
    snapshot_stats = (
        with_valid_session_date(history)
        .select(*entry_cols, "session_date")
        .distinct()
        .withColumn(
            "last_seen", lag("session_date").over(date_ordered_window(*entry_cols))
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            expr("count(*) AS entry_count"),
            expr(
                "if(count(last_seen) = count(*), min(last_seen), NULL) AS all_seen_since"
            ),
        )
    )
    index_window = date_ordered_window("index_code")
    same_size = lag("entry_count").over(index_window) == col("entry_count")
    is_stale = same_size & (col("all_seen_since") == col("previous_date"))
    last_change_date = F.max(expr("if(is_stale, NULL, session_date)")).over(
        index_window
    )
    return (
        snapshot_stats.withColumn(
            "previous_date", lag("session_date").over(index_window)
        )
        .withColumn("is_stale", is_stale)
        .withColumn("unchanged_since", last_change_date)
        .filter("is_stale")
        .select(*SNAPSHOT_KEY, "previous_date", "unchanged_since", "entry_count")
    )


def duplicate_inflation(history: DataFrame) -> DataFrame:
    """Find company totals inflated by duplicate rows, with the excess quantity.

    Most rows are unique, so a partial aggregation before the shuffle would just hold a task's
    entire input in memory. Duplicates are numbered with a window after the shuffle instead.
    """
    group_cols = ["session_date", "company", "sector"]
    duplicate_window = Window.partitionBy(
        "index_code", "ticker", *group_cols, "quantity"
    ).orderBy("quantity")
    return (
        with_valid_session_date(history)
        .withColumn("is_extra", row_number().over(duplicate_window) > 1)
        .groupBy(*group_cols)
        .agg(
            expr("coalesce(sum(quantity), 0) AS reported_quantity"),
            expr(
                "coalesce(sum(quantity) FILTER (WHERE NOT is_extra), 0) AS distinct_quantity"
            ),
            expr(
                "coalesce(sum(quantity) FILTER (WHERE is_extra), 0) AS excess_quantity"
            ),
            expr("count_if(is_extra) AS extra_rows"),
        )
        .filter("extra_rows > 0")
    )


def name_variants(history: DataFrame) -> DataFrame:
    """Find name variants that split a company's totals; the most frequent one is preferred."""
    name_counts = (
        history.groupBy("company")
        .agg(expr("count(*) AS row_count"))
        .select("company", name_key(col("company")).alias("name_key"), "row_count")
    )
    return (
        with_group_aggregates(
            name_counts,
            ["name_key"],
            expr("count_if(name_key <> '') AS spellings"),
            expr("min_by(company, (-row_count, company)) AS preferred_name"),
        )
        .filter("spellings > 1")
        .drop("spellings")
    )


def check_weight_sums(history: DataFrame) -> DataFrame:
    """Check that each snapshot's weights sum to 100 and its sector totals match their tickers."""
    weight_cols = ("weight_pct", "sector_weight_pct", "sector_cum_weight_pct")
    finite_weights = {
        name: expr(f"if(abs({name}) < double('inf'), {name}, NULL)")
        for name in weight_cols
    }
    sector_totals = (
        with_valid_session_date(history)
        .withColumns(finite_weights)
        .groupBy(*SNAPSHOT_KEY, "sector")
        .agg(
            expr("count(*) AS row_count"),
            expr("sum(weight_pct) AS weight"),
            expr("coalesce(sum(sector_weight_pct), 0) AS summed"),
            expr("min(sector_cum_weight_pct) AS least_stated"),
            expr("max(sector_cum_weight_pct) AS most_stated"),
        )
    )
    deviation = expr("greatest(most_stated - summed, summed - least_stated)")
    exceeds_tolerance = isnotnull("sector") & (deviation > SECTOR_WEIGHT_TOLERANCE)
    weight_sum = expr("round(coalesce(sum(weight), 0), 3)")
    return sector_totals.groupBy(*SNAPSHOT_KEY).agg(
        expr("sum(row_count) AS row_count"),
        weight_sum.alias("weight_sum"),
        weight_sum.between(*INDEX_WEIGHT_RANGE).alias("adds_up"),
        expr("count(sector) AS sector_count"),
        count_if(exceeds_tolerance).alias("sectors_off"),
    )
