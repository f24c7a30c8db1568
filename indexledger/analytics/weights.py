"""Index weight reports: composition, concentration, caps, volatility and returns."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    least,
    lit,
    stddev,
    trunc,
    when,
    zeroifnull,
)

from indexledger.operators.calendar import latest_snapshots
from indexledger.operators.groups import (
    join_null_safe,
    with_running_sums,
    top_n_per_group,
)
from indexledger.operators.holdings import (
    HAS_POSITIVE_WEIGHT,
    HAS_TICKER,
    HAS_WEIGHT,
    HOLDING_KEY,
    SNAPSHOT_KEY,
    aggregate_weights,
    holdings,
    date_ordered_window,
)

_HAS_COMPANY_WEIGHT = f"{HAS_POSITIVE_WEIGHT} AND company IS NOT NULL"


def current_compositions(history: DataFrame) -> DataFrame:
    """Return each index's latest snapshot, ranked by weight, with the cumulative weight."""
    latest_rows = latest_snapshots(history.filter(HAS_TICKER)).withColumn(
        "weight_pct", expr(f"if({HAS_WEIGHT}, weight_pct, NULL)")
    )
    value_cols = ["company", "sector", "quantity", "weight_pct"]
    ranked = with_running_sums(
        holdings(latest_rows, *value_cols),
        ["index_code"],
        [desc_nulls_last("weight_pct"), "ticker"],
        {"position": lit(1), "running": zeroifnull("weight_pct")},
    )
    return ranked.selectExpr(
        *HOLDING_KEY,
        "session_date",
        *value_cols,
        "int(position) AS weight_rank",
        "round(running, 3) AS running_weight_pct",
    )


def concentration(history: DataFrame) -> DataFrame:
    """Compute company concentration metrics per index and date."""
    company_weights = aggregate_weights(
        history.filter(_HAS_COMPANY_WEIGHT), "company"
    ).drop("company")
    snapshot_totals = company_weights.groupBy(*SNAPSHOT_KEY).agg(
        expr("count(*) AS company_count"),
        expr("sum(weight) AS total"),
        expr("sum(weight * weight) AS squares"),
    )
    top_weights = (
        top_n_per_group(company_weights, SNAPSHOT_KEY, [desc("weight")], 10, "position")
        .groupBy(*SNAPSHOT_KEY)
        .agg(expr("max(weight) AS top1"), expr("sum(weight) AS top10"))
    )
    return snapshot_totals.join(top_weights, SNAPSHOT_KEY).selectExpr(
        *SNAPSHOT_KEY,
        "company_count",
        "top1 / total AS top1_share",
        "top10 / total AS top10_share",
        "try_divide(squares, total * total) AS herfindahl",
        "try_divide(total * total, squares) AS effective_companies",
    )


def capped_weights(history: DataFrame, cap_pct: float = 20) -> DataFrame:
    """Cap each index's current company weights and redistribute the excess pro rata.

    No iteration is needed. If the largest `k` companies are capped, the others are scaled by
    `(100 - k * cap) / their weight`, and the correct factor is the maximum over the few possible
    values of `k`. Indexes with too few companies to reach 100 percent under the cap are
    equal-weighted.
    """
    if not 0 < cap_pct <= 100:
        raise ValueError("the cap must lie above 0 and at most at 100 percent")
    min_companies = ceil(100 / cap_pct)
    company_weights = aggregate_weights(
        latest_snapshots(history.filter(_HAS_COMPANY_WEIGHT)), "company"
    )
    top_companies = top_n_per_group(
        company_weights,
        ["index_code"],
        [desc("weight"), "company"],
        min_companies,
        "position",
    )
    ranked = company_weights.join(
        top_companies.select("index_code", "company", "position"),
        ["index_code", "company"],
        "left",
    )
    scale_factors = [
        (100 - num_capped * cap_pct)
        / expr(f"sum(if(position <= {num_capped}, NULL, weight))")
        for num_capped in range(min_companies)
    ]
    capped_weight = when(col("size") * cap_pct <= 100, 100 / col("size")).otherwise(
        least(lit(float(cap_pct)), col("weight") * col("factor"))
    )
    index_stats = ranked.groupBy("index_code").agg(
        expr("count(*) AS size"),
        expr("sum(weight) AS total"),
        array_max(array(*scale_factors)).alias("factor"),
    )
    return join_null_safe(company_weights, index_stats, ["index_code"]).select(
        "index_code",
        "company",
        "session_date",
        expr("100 * weight / total AS weight_pct"),
        capped_weight.alias("capped_weight_pct"),
    )


def rolling_weight_stats(history: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute each holding's weight mean, range and stddev over its last `window_size` snapshots."""
    rolling_window = date_ordered_window(*HOLDING_KEY).rowsBetween(1 - window_size, 0)
    return holdings(history.filter(HAS_WEIGHT), "weight_pct").select(
        *HOLDING_KEY,
        "session_date",
        "weight_pct",
        count("*").over(rolling_window).cast("int").alias("sample_size"),
        avg("weight_pct").over(rolling_window).alias("avg_weight"),
        F.min("weight_pct").over(rolling_window).alias("min_weight"),
        F.max("weight_pct").over(rolling_window).alias("max_weight"),
        stddev("weight_pct").over(rolling_window).alias("stddev_weight"),
    )


def price_levels(history: DataFrame) -> DataFrame:
    """Compute each holding's weight per share as `level`, its price relative to the index."""
    valid_rows = history.filter(f"{HAS_POSITIVE_WEIGHT} AND quantity > 0")
    level = expr("weight_pct / quantity")
    return holdings(valid_rows, "weight_pct", "quantity").withColumn("level", level)


def implied_returns(history: DataFrame) -> DataFrame:
    """Compute each holding's monthly growth and maximum drawdown factors relative to its index.

    Results are not split-adjusted.
    """
    holding_month_key = [*HOLDING_KEY, "month_start"]
    month_to_date_window = date_ordered_window(*holding_month_key).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        price_levels(history)
        .withColumn("month_start", trunc("session_date", "month"))
        .withColumn("peak", F.max("level").over(month_to_date_window))
        .groupBy(*holding_month_key)
        .agg(
            expr("count(*) AS session_count"),
            expr(
                "max_by(level, session_date) / min_by(level, session_date) AS growth_factor"
            ),
            expr("min(level / peak) AS worst_factor"),
        )
        .filter("session_count >= 2")
    )
