"""Detect anomalies in data quality metrics against a rolling baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    lag,
    lit,
    size,
    trunc,
    when,
)

from indexledger.functions.arrays import array_median, median_absolute_deviation
from indexledger.operators.holdings import date_ordered_window

# Scales the median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_SCALE_FACTOR = 1.4826
# The spread is at least this fraction of the expected count, or one row, so stable counts can vary.
_MIN_RELATIVE_SPREAD = 0.02
# Rebalances differ in size, so the jump on a month's first session may vary by this fraction.
_JUMP_SPREAD = 0.1
_JUMP_LOOKBACK = 12


def detect_quality_anomalies(
    profiles: DataFrame, lookback: int = 20, min_history: int = 5, tolerance: float = 5
) -> DataFrame:
    """Flag row, null and distinct counts that deviate from those of the preceding dates.

    `profiles` is the output of `profile_columns` by date. A metric's `expected` value is its
    median over the previous `lookback` dates, and `score` is its robust z-score. The bounds
    therefore track gradual growth and are not widened by past outliers.
    The first `min_history` dates have no expected value and are never flagged.

    Indexes are rebalanced on each month's first session, so its expected value is adjusted by the
    median jump of previous month starts. It is not scored until one such jump has been observed.
    """
    metrics = profiles.selectExpr(
        "session_date",
        """stack(
            3,
            'row_count', row_count,
            column_name || '.null_count', null_count,
            column_name || '.distinct_count', distinct_count
        ) AS (metric, observed)""",
    ).distinct()
    lookback_window = date_ordered_window("metric").rowsBetween(-lookback, -1)
    recent = col("recent")
    expected = col("expected")
    spread = col("spread")
    level, jumps = col("level"), col("jumps")
    previous_month = trunc(
        lag("session_date").over(date_ordered_window("metric")), "month"
    )
    jump_window = date_ordered_window("metric", "starts_month").rowsBetween(
        -_JUMP_LOOKBACK, -1
    )
    previous_jumps = collect_list(col("observed") - level).over(jump_window)
    spread_candidates = (
        _MAD_SCALE_FACTOR * median_absolute_deviation(recent, level),
        _MAD_SCALE_FACTOR * median_absolute_deviation(jumps, expected - level),
        _JUMP_SPREAD * F.abs(expected - level),
        _MIN_RELATIVE_SPREAD * expected,
        lit(1.0),
    )
    score = (col("observed") - expected) / spread
    return (
        metrics.withColumn("recent", collect_list("observed").over(lookback_window))
        .withColumn("starts_month", (previous_month < trunc("session_date", "month")))
        .withColumn("level", when(size(recent) >= min_history, array_median(recent)))
        .withColumn(
            "jumps", when(col("starts_month"), previous_jumps).otherwise(lit([0.0]))
        )
        .withColumn("expected", level + array_median(jumps))
        .withColumn("spread", greatest(*spread_candidates))
        .select(
            "session_date",
            "metric",
            "observed",
            "expected",
            (expected - tolerance * spread).alias("lower_bound"),
            (expected + tolerance * spread).alias("upper_bound"),
            score.alias("score"),
            coalesce(F.abs(score) > tolerance, lit(False)).alias("is_anomaly"),
        )
    )
