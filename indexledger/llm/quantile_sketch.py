"""Mergeable quantile sketches as tables (DDSketch: Masson, Rim and Lee, VLDB 2019).

A sketch counts values in logarithmic buckets, with one row of `level` and `weight` per bucket.
Sketches merge by summing weights, so the result is independent of partitioning, and sketches of
separate crawls can be stored and merged later. The relative error of a quantile is at most
`RELATIVE_ERROR`, and twelve orders of magnitude take under 1,400 rows.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, log, when

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Build one sketch per group for a non-negative numeric column, ignoring nulls."""
    value = col(column)
    upper_bound = F.pow(
        lit(_BUCKET_GROWTH_FACTOR), ceil(log(value) / math.log(_BUCKET_GROWTH_FACTOR))
    )
    level = when(value > 0, upper_bound * 2 / (1 + _BUCKET_GROWTH_FACTOR)).otherwise(
        0.0
    )
    return (
        df.filter(value.isNotNull())
        .groupBy(*keys, level.alias("level"))
        .agg(count("*").alias("weight"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same values for `keys`."""
    return sketches.groupBy(*keys, "level").agg(F.sum("weight").alias("weight"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's `n_values` and one quantile column per name in `probabilities`.

    A quantile is the smallest level at which the cumulative distribution reaches the probability.
    """
    window = Window.partitionBy(*keys)
    cdf = F.sum("weight").over(window.orderBy("level")) / F.sum("weight").over(window)
    quantiles = (
        F.min(when(col("_reached") >= probability, col("level"))).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        sketches.withColumn("_reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("weight").alias("n_values"), *quantiles)
    )
