"""Row numbering within groups of any size, for rows ordered by a pseudo-random fraction."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)


def hash_fraction(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def with_group_rank(
    df: DataFrame,
    group_keys: Sequence[str],
    fraction_col: str,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Add each row's zero-based `rank` within its group, and the `group_size`. Nulls form a group.

    Rows are ordered by `fraction_col`, which must be uniformly distributed over [0, 1), and then
    by `tiebreakers`. For n rows, that range is split into about sqrt(n) buckets. Rows are numbered
    within their bucket and offset by the row count of the preceding buckets, so neither step gives
    a task much more than sqrt(n) rows. `df` is read three times and should be materialized.
    """
    n_buckets = math.isqrt(df.count()) + 1
    bucket_key = struct(
        *group_keys, floor(col(fraction_col) * n_buckets).alias("_slice")
    )
    bucketed = df.withColumn("_cell", bucket_key)

    window = Window.partitionBy(*(f"_cell.{name}" for name in group_keys))
    offsets = (
        bucketed.groupBy("_cell")
        .agg(count("*").alias("_rows"))
        .select(
            "_cell",
            (F.sum("_rows").over(window.orderBy("_cell._slice")) - col("_rows")).alias(
                "_before"
            ),
            F.sum("_rows").over(window).alias("group_size"),
        )
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("_cell").orderBy(fraction_col, *tiebreakers)
    )
    return (
        bucketed.join(offsets, "_cell")
        .withColumn("rank", col("_before") + rank_in_bucket - 1)
        .drop("_cell", "_before")
    )
