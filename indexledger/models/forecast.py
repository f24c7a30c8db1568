"""Forecast each company's next daily total with a prediction interval."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    expr,
    percentile,
    size,
    struct,
    zeroifnull,
)

from indexledger.analytics.companies import daily_totals, recent_totals
from indexledger.functions.arrays import array_median
from indexledger.operators.calendar import latest_sessions, filter_sessions
from indexledger.session import materialize

LOOKBACK = 20
# A missing or duplicate page causes a one-day outlier, while a rebalance causes a level shift. A
# short rolling median ignores the former and quickly adapts to the latter.
_MEDIAN_WINDOW_SIZES = (3, 5, 7)
# Used when the history is too short for calibration.
_DEFAULT_INTERVAL_WIDTH = 3.0
_GRID_STEPS = 200


def forecast_totals(
    history: DataFrame, num_test_dates: int = 10, coverage: float = 0.9
) -> DataFrame:
    """Forecast the totals for the latest dates, each using only the company's prior totals.

    Dates before the test period determine the median window size and the prediction interval
    width: the multiple of a company's recent volatility that covered `coverage` of those totals.
    """
    totals = materialize(daily_totals(history), "daily-totals")
    test_sessions = latest_sessions(totals, num_test_dates)
    examples = totals.withColumn("recent", recent_totals(LOOKBACK)).filter(
        size("recent") == LOOKBACK
    )
    train_df = examples.filter(
        f"session_date < DATE '{test_sessions[-1]}'" if test_sessions else "false"
    )
    window_size, width = _calibrate(train_df, coverage)
    margin = width * _recent_volatility()
    return (
        filter_sessions(examples, test_sessions)
        .withColumn("forecast", _median_of_last(window_size))
        .select(
            "company",
            "session_date",
            "total_quantity",
            element_at("recent", -1).alias("last_quantity"),
            "forecast",
            (col("forecast") - margin).alias("lower_bound"),
            (col("forecast") + margin).alias("upper_bound"),
        )
    )


def _calibrate(train_df: DataFrame, coverage: float) -> tuple[int, float]:
    """Return the median window size with the lowest absolute error, and its interval width."""
    errors = {
        f"error_{window_size}": F.abs(
            col("total_quantity") - _median_of_last(window_size)
        )
        for window_size in _MEDIAN_WINDOW_SIZES
    }
    # Log-scale bucketing keeps the quantile deterministic and its memory use low at any scale.
    bucket_sql = f"expm1(ceil(log1p(%s / unrest) * {_GRID_STEPS}) / {_GRID_STEPS})"
    metric_exprs = [
        struct(
            zeroifnull(F.sum(name)),
            percentile(expr(bucket_sql % name), coverage),
        )
        for name in errors
    ]
    metrics = (
        train_df.withColumns({**errors, "unrest": _recent_volatility()})
        .agg(*metric_exprs)
        .first()
    )
    window_size, (_, width) = min(
        zip(_MEDIAN_WINDOW_SIZES, metrics), key=lambda fit: fit[1][0]
    )
    return window_size, _DEFAULT_INTERVAL_WIDTH if width is None else width


def _median_of_last(window_size: int) -> Column:
    return array_median(F.slice("recent", -window_size, window_size))


def _recent_volatility() -> Column:
    """Return the recent mean absolute daily change, plus a floor so flat series get a margin."""
    abs_changes = f"""zip_with(
        slice(recent, 1, {LOOKBACK - 1}), slice(recent, 2, {LOOKBACK - 1}),
        (before, after) -> abs(double(after) - before)
    )"""
    mean_abs_change = (
        f"aggregate({abs_changes}, 0D, (total, step) -> total + step) / {LOOKBACK - 1}"
    )
    return expr(f"{mean_abs_change} + 0.02D * abs(double(array_max(recent))) + 1")
