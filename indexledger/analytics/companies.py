"""Time series reports on daily company totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    collect_list,
    datediff,
    greatest,
    lag,
    lead,
    least,
    lit,
    size,
    trunc,
    when,
)

from indexledger.functions.arrays import array_median, median_absolute_deviation
from indexledger.operators.calendar import (
    date_column,
    with_valid_session_date,
    session_calendar,
    session_dates,
)
from indexledger.operators.groups import top_n_per_group
from indexledger.operators.holdings import HOLDING_KEY, date_ordered_window

_HAS_COMPANY_AND_QUANTITY = "company IS NOT NULL AND quantity IS NOT NULL"
_SHARE_TYPES = ("common", "preferred", "unit", "other")
# A share class is a type, optionally followed by listing flags: `ON NM`, `PNA N2`, `UNT`.
_SHARE_TYPE = """
    CASE
        WHEN substring_index(share_class, ' ', 1) = 'ON' THEN 'common'
        WHEN startswith(share_class, 'PN') THEN 'preferred'
        WHEN substring_index(share_class, ' ', 1) = 'UNT' THEN 'unit'
        ELSE 'other'
    END
"""


def daily_totals(history: DataFrame) -> DataFrame:
    """Return `total_quantity` per non-null company and date, across all indexes and sectors."""
    totals = (
        history.filter(_HAS_COMPANY_AND_QUANTITY)
        .groupBy("company", date_column(history))
        .agg(F.expr("sum(quantity) AS total_quantity"))
    )
    return with_valid_session_date(totals).select(
        "company", "session_date", "total_quantity"
    )


def recent_totals(lookback: int) -> Column:
    """Collect the company's previous `lookback` values of `daily_totals`, oldest first."""
    lookback_window = date_ordered_window("company").rowsBetween(-lookback, -1)
    return collect_list("total_quantity").over(lookback_window)


def top_movers(refined: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` largest increases and `top_n` largest decreases per date."""
    changes = refined.filter("quantity_change <> 0").withColumn(
        "direction", F.expr("if(quantity_change > 0, 'up', 'down')")
    )
    order_by = [F.abs("quantity_change").desc(), "company", "sector"]
    return top_n_per_group(
        changes, ["session_date", "direction"], order_by, top_n, "move_rank"
    ).selectExpr(
        "session_date",
        "direction",
        "move_rank",
        "company",
        "sector",
        "total_quantity",
        "quantity_change",
        "try_divide(100D * quantity_change, previous_quantity) AS change_pct",
    )


def like_for_like_changes(history: DataFrame) -> DataFrame:
    """Decompose each company's change between sessions into real change and collection artifacts.

    `duplicate_effect` comes from duplicate rows, and `coverage_effect` from indexes collected on
    only one of the two dates. `presence_effect` comes from holdings in the remaining indexes that
    appear on only one date: a skipped page is indistinguishable from an entry or an exit. The rest
    of `reported_change`, from holdings present on both dates, is `like_for_like_change`. A missing
    company counts as 0, and all-zero rows are dropped.
    """
    valid_rows = history.filter(_HAS_COMPANY_AND_QUANTITY)
    snapshots = session_dates(valid_rows, ["index_code"]).selectExpr(
        "index_code", "session_date AS other_date", "true AS collected"
    )
    effect_exprs = {
        "duplicate_effect": "reported - once",
        "coverage_effect": "if(collected, 0, once)",
        "presence_effect": "if(collected AND NOT held, once, 0)",
        "like_for_like_change": "if(held, once, 0)",
    }
    return (
        _holding_changes(valid_rows)
        .join(snapshots, ["index_code", "other_date"], "left")
        .groupBy("session_date", "company")
        .agg(
            F.expr("sum(reported) AS reported_change"),
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in effect_exprs.items()),
        )
        .filter(" OR ".join(f"{name} <> 0" for name in effect_exprs))
    )


def _holding_changes(history: DataFrame) -> DataFrame:
    """Compute each holding's quantity change, both raw (`reported`) and deduplicated (`once`).

    The holding is present in one of the two sessions compared; `held` indicates whether it is also
    present on `other_date`. All windows share one shuffle and one sort, and unchanged holdings are
    filtered out.
    """
    partition_cols = [*HOLDING_KEY, "company"]
    dedup_cols = ["session_date", "sector", "quantity"]
    dedup_window = Window.partitionBy(*partition_cols).orderBy(*dedup_cols)
    same_day, same_sector, same_quantity = (
        lag(name).over(dedup_window).eqNullSafe(col(name)) for name in dedup_cols
    )
    deduped_quantity = when(same_day & same_sector & same_quantity, 0).otherwise(
        col("quantity")
    )
    day_window = Window.partitionBy(*partition_cols, "session_date")
    holding_window = date_ordered_window(*partition_cols)
    return (
        with_valid_session_date(history.filter("index_code IS NOT NULL"))
        .withColumns({"is_first": ~same_day, "once": deduped_quantity})
        .withColumns(
            {
                "reported": F.sum("quantity").over(day_window),
                "once": F.sum("once").over(day_window),
            }
        )
        .filter("is_first")
        .select(
            "*",
            lag("session_date").over(holding_window).alias("last_held"),
            lead("session_date").over(holding_window).alias("next_held"),
            *(
                lag(name).over(holding_window).alias(f"last_{name}")
                for name in ("reported", "once")
            ),
        )
        .join(broadcast(session_calendar(history)), "session_date")
        .withColumn("held_before", F.expr("(last_held = previous_date) IS TRUE"))
        .selectExpr(
            "index_code",
            "company",
            # Emit a change for the current session, unless it is the earliest, and an exit for the
            # next session if the holding is missing from it.
            """stack(
                2,
                nvl2(previous_date, session_date, NULL), previous_date, held_before,
                reported - if(held_before, last_reported, 0), once - if(held_before, last_once, 0),
                nullif(next_date, next_held), next_date, false, -reported, -once
            ) AS (session_date, other_date, held, reported, once)""",
        )
        .filter("session_date IS NOT NULL AND (reported <> 0 OR once <> 0)")
    )


def monthly_summary(history: DataFrame) -> DataFrame:
    """Aggregate daily company totals by month, with the change from the previous calendar month."""
    monthly_stats = (
        daily_totals(history)
        .groupBy("company", trunc("session_date", "month").alias("month_start"))
        .agg(
            F.expr("count(*) AS session_count"),
            F.expr("min_by(total_quantity, session_date) AS open_quantity"),
            F.expr("max_by(total_quantity, session_date) AS close_quantity"),
            F.expr("min(total_quantity) AS low_quantity"),
            F.expr("max(total_quantity) AS high_quantity"),
            F.expr("avg(total_quantity) AS avg_quantity"),
        )
    )
    company_window = Window.partitionBy("company").orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(company_window), 1) == col(
        "month_start"
    )
    change = col("close_quantity") - lag("close_quantity").over(company_window)
    return monthly_stats.withColumn("month_change", when(is_consecutive, change))


def total_outliers(
    history: DataFrame,
    lookback: int = 20,
    min_history: int = 10,
    mad_threshold: float = 5,
    relative_threshold: float = 0.25,
) -> DataFrame:
    """Find daily company totals that deviate from the median of the previous `lookback` totals.

    The deviation must exceed both `mad_threshold` times the median absolute deviation (MAD) and
    `relative_threshold` times the absolute value of the median.
    """
    deviation = F.abs(col("total_quantity") - col("baseline"))
    threshold = greatest(
        mad_threshold * col("spread"), relative_threshold * F.abs("baseline")
    )
    return (
        daily_totals(history)
        .withColumn("recent", recent_totals(lookback))
        .filter(size("recent") >= min_history)
        .withColumn("baseline", array_median(col("recent")))
        .withColumn("spread", median_absolute_deviation(col("recent"), col("baseline")))
        .filter(deviation > threshold)
        .drop("recent")
    )


def forward_filled_totals(history: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Forward-fill each company's total for up to `max_age_days` calendar days."""
    latest_date = (
        session_dates(history.filter(_HAS_COMPANY_AND_QUANTITY))
        .agg(F.max("session_date"))
        .scalar()
    )
    fill_days = least(
        lit(max_age_days),
        datediff(
            lead("session_date").over(date_ordered_window("company")), "session_date"
        )
        - 1,
        datediff(latest_date, "session_date"),
    )
    return (
        daily_totals(history)
        .withColumn("last_age", fill_days)
        .selectExpr("*", "explode(sequence(0, last_age)) AS age_days")
        .selectExpr(
            "company",
            "date_add(session_date, age_days) AS calendar_date",
            "session_date AS source_date",
            "total_quantity",
            "age_days",
        )
    )


def share_class_mix(history: DataFrame) -> DataFrame:
    """Break down daily company totals into common shares, preferred shares, units and others."""
    share_type_sums = [
        F.expr(
            f"coalesce(sum(quantity) FILTER (WHERE kind = '{share_type}'), 0) AS {share_type}_quantity"
        )
        for share_type in _SHARE_TYPES
    ]
    return (
        with_valid_session_date(history)
        .withColumn("kind", F.expr(_SHARE_TYPE))
        .groupBy("session_date", "company")
        .agg(
            *share_type_sums,
            F.expr("coalesce(sum(quantity), 0) AS total_quantity"),
            F.expr("count(DISTINCT ticker) AS ticker_count"),
        )
    )
