"""Single-pass profiling of the history using fixed-size, mergeable sketches."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    when,
    xxhash64,
)

from indexledger.operators.calendar import with_valid_session_date

# The sketch keeps the 2**14 smallest hashes: exact up to that count, within about 0.8% above it.
_DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error of about 0.05%.
_QUANTILE_SKETCH_SIZE = 10_000
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def distinct_constituents(history: DataFrame) -> DataFrame:
    """Estimate distinct ticker, company and holding counts per sector and month."""
    return (
        with_valid_session_date(history)
        .groupBy(trunc("session_date", "month").alias("month_start"), "sector")
        .agg(
            expr("count(*) AS row_count"),
            _approx_count_distinct("ticker").alias("approx_tickers"),
            _approx_count_distinct("company").alias("approx_companies"),
            _approx_count_distinct("ticker", "index_code").alias("approx_holdings"),
        )
    )


def _approx_count_distinct(column: str, *extra_cols: str) -> Column:
    """Estimate a distinct count with a theta sketch, which is unaffected by order or duplicates."""
    key_hash = when(isnotnull(column), xxhash64(column, *extra_cols))
    return theta_sketch_estimate(theta_sketch_agg(key_hash, _DISTINCT_SKETCH_BITS))


def quantity_quantiles(history: DataFrame) -> DataFrame:
    """Estimate quantity quantiles per date to monitor the collected data for drift.

    The sketch stores 64-bit integers, not doubles, so each estimate is an observed quantity.
    """
    sketch = kll_sketch_agg_bigint("quantity", _QUANTILE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(sketch, lit(list(_QUANTILES.values())))
    return (
        with_valid_session_date(history.filter("quantity IS NOT NULL"))
        .groupBy("session_date")
        .agg(
            expr("count(*) AS value_count"),
            expr("min(quantity) AS min_quantity"),
            expr("max(quantity) AS max_quantity"),
            *(
                quantiles[position].alias(name)
                for position, name in enumerate(_QUANTILES)
            ),
        )
    )


def most_held_companies(history: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find companies in at least `min_share` of all rows; none below half that share is returned.

    A frequent-items sketch with `n` entries has an error below `3.5 / n` of the row count. It is
    sized to keep that under a quarter of `min_share`, and the cutoff is midway between the bounds.
    """
    top_k = ceil(2 / min_share)
    max_items_tracked = ceil(16 / min_share)
    return (
        history.filter("company IS NOT NULL")
        .selectExpr(
            f"approx_top_k(company, {top_k}, {max_items_tracked}) AS top",
            "count(*) AS total_rows",
        )
        .selectExpr("inline(top) AS (company, approx_rows)", "total_rows")
        .filter(col("approx_rows") >= 0.75 * min_share * col("total_rows"))
    )
