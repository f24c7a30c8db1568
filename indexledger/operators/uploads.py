"""Operators for uploads. An upload is the set of rows sharing an `object_key` and `landed_at`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from indexledger.operators.groups import join_null_safe


def with_arrival_flag(df: DataFrame, arrived: bool) -> DataFrame:
    """Add an `arrived` column: true for incoming rows, false for previously stored rows."""
    return df.withColumn("arrived", lit(arrived))


def union_with_arrivals(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Union stored and incoming rows, adding the `arrived` flag to distinguish them."""
    return with_arrival_flag(stored, False).unionByName(
        with_arrival_flag(arrived, True), allowMissingColumns=True
    )


def find_conflicting_keys(df: DataFrame) -> DataFrame:
    """Return each `object_key` with multiple uploads and identify its latest upload.

    Uploads are ordered by `landed_at`. Rows flagged as `arrived` count as a separate upload and
    take precedence on a tie. The result is usually small.
    """
    return (
        df.groupBy("object_key")
        .agg(
            expr("max(landed_at) AS winner_at"),
            expr(
                "max(landed_at) FILTER (WHERE arrived) <=> max(landed_at) AS winner_arrived"
            ),
            expr(
                "min(landed_at) < max(landed_at) OR min(arrived) < max(arrived) AS contested"
            ),
        )
        .filter("contested")
        .drop("contested")
    )


def mark_superseded(df: DataFrame, conflicting_keys: DataFrame) -> DataFrame:
    """Add a `superseded` flag that is true for rows outside the latest upload of their key."""
    superseded_sql = "winner_at IS NOT NULL AND (landed_at <> winner_at OR arrived <> winner_arrived)"
    joined = join_null_safe(df, conflicting_keys, ["object_key"], "left")
    return joined.withColumn("superseded", expr(superseded_sql)).drop(
        "winner_at", "winner_arrived"
    )


def keep_latest_uploads(
    df: DataFrame, conflicting_keys: DataFrame | None = None
) -> DataFrame:
    """Keep all rows of the latest upload for each key.

    Pass `conflicting_keys` to reuse a precomputed result of `find_conflicting_keys`.
    """
    marked = mark_superseded(
        df, find_conflicting_keys(df) if conflicting_keys is None else conflicting_keys
    )
    return marked.filter("NOT superseded").drop("superseded")


def summarize_uploads(df: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return the row count, distinct ticker count and total quantity of each upload."""
    return df.groupBy("object_key", "landed_at", *extra_keys).agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT ticker) AS ticker_count"),
        expr("sum(quantity) AS total_quantity"),
    )
