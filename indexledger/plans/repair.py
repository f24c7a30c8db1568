"""Impute holdings that are missing from the history because pages were skipped.

A skipped page looks like twenty tickers leaving an index and returning the next day. It can be
detected because the snapshot's weights sum to less than 100 percent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, last, when

from indexledger import schemas
from indexledger.operators.groups import join_null_safe, prefilter_by_keys
from indexledger.operators.holdings import SNAPSHOT_KEY, holdings
from indexledger.session import materialize
from indexledger.sources.partitioned import PartitionedDataset

# Source weights are rounded to three decimals, so a complete snapshot may not sum to exactly 100.
COMPLETE_WEIGHT_THRESHOLD = 99.9

_VALUE_COLUMNS = ("company", "sector", "quantity", "weight_pct")
REPAIRED_SCHEMA = schemas.build_schema(
    *(schemas.SNAPSHOTS[name] for name in (*SNAPSHOT_KEY, "ticker", *_VALUE_COLUMNS)),
    source_date=schemas.DATE,
)


def repair_holdings(
    history: DataFrame, weight_threshold: float = COMPLETE_WEIGHT_THRESHOLD
) -> DataFrame:
    """Forward-fill missing holdings, returning one row per index, date and ticker.

    A snapshot is incomplete if its weights sum to less than `weight_threshold`. A missing ticker
    is imputed if it appears in both the previous and the next complete snapshot, using the values
    from the previous one. Nothing is imputed unless both exist, and no dates are added to an
    index. `source_date` records the date that each row's values come from.

    Weights outside 0-100 are treated as null, and duplicates are merged by taking the maximum of
    each value column. The result is clustered by date.
    """
    valid_weight = expr("if(weight_pct BETWEEN 0 AND 100, weight_pct, NULL)")
    deduplicated = holdings(
        history.withColumn("weight_pct", valid_weight), *_VALUE_COLUMNS, by_date=True
    )
    holdings_df = materialize(deduplicated, "holdings")
    comparisons = materialize(
        _find_comparison_snapshots(holdings_df, weight_threshold), "short-snapshots"
    )
    fill_values_sql = (
        f"max(struct(session_date AS source_date, {', '.join(_VALUE_COLUMNS)}))"
    )
    imputed = (
        join_null_safe(
            prefilter_by_keys(holdings_df, comparisons, SNAPSHOT_KEY),
            comparisons,
            SNAPSHOT_KEY,
        )
        .groupBy("index_code", "short_date", "ticker")
        .agg(
            expr(
                f"{fill_values_sql} FILTER (WHERE session_date < short_date) AS earlier"
            ),
            expr("count(*) = 2 AND NOT bool_or(session_date = short_date) AS skipped"),
        )
        .filter("skipped")
        .selectExpr("index_code", "short_date AS session_date", "ticker", "earlier.*")
        .hint("rebalance", "session_date")
    )
    return holdings_df.withColumn("source_date", col("session_date")).unionByName(
        imputed
    )


def repair(history: DataFrame, output_root: str) -> DataFrame:
    """Overwrite the date-partitioned output with the repaired holdings, and read them back."""
    dataset = PartitionedDataset(history.sparkSession, output_root, REPAIRED_SCHEMA)
    dataset.replace_all(repair_holdings(history), clustered=True)
    return dataset.read()


def _find_comparison_snapshots(
    holdings_df: DataFrame, weight_threshold: float
) -> DataFrame:
    """Map each incomplete snapshot (`short_date`) to the three sessions to compare.

    These are its own session and those of the index's previous and next complete snapshots.
    """
    # Sum as decimals so that the total does not depend on row order.
    total_weight = expr(
        "round(sum(CAST(coalesce(weight_pct, 0) AS DECIMAL(18, 15))), 3)"
    )
    snapshots = holdings_df.groupBy(SNAPSHOT_KEY).agg(
        (total_weight >= weight_threshold).alias("complete")
    )
    nearest_complete_date = last(
        when(col("complete"), col("session_date")), ignorenulls=True
    )
    window = Window.partitionBy("index_code").rowsBetween(Window.unboundedPreceding, 0)
    return (
        snapshots.withColumn(
            "earlier", nearest_complete_date.over(window.orderBy("session_date"))
        )
        .withColumn(
            "later", nearest_complete_date.over(window.orderBy(desc("session_date")))
        )
        .filter("NOT complete AND earlier IS NOT NULL AND later IS NOT NULL")
        .selectExpr(
            "index_code",
            "session_date AS short_date",
            "explode(array(earlier, session_date, later)) AS session_date",
        )
    )
