"""Data quality rules and column profiling, each computed in a single pass."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from indexledger.schemas import quoted


@dataclass(frozen=True)
class QualityRule:
    """An integer metric computed on a DataFrame and the condition it must satisfy."""

    name: str
    metric: Callable[[DataFrame], Column]
    passes: Callable[[Column], Column]


def no_rows_where(name: str, condition: str) -> QualityRule:
    """Build a rule that counts the rows matching a SQL condition and passes if there are none."""
    return QualityRule(
        name, lambda df: count_if(expr(condition)), lambda count: count == 0
    )


HAS_COLUMNS = QualityRule(
    "column_count", lambda df: lit(len(df.columns)), lambda count: count > 0
)
HAS_ROWS = QualityRule("row_count", lambda df: F.count("*"), lambda count: count > 0)

DEFAULT_RULES = (HAS_COLUMNS,)
REFINED_RULES = (
    HAS_COLUMNS,
    HAS_ROWS,
    no_rows_where("null_keys", "company IS NULL OR sector IS NULL"),
    no_rows_where("bad_totals", "total_quantity IS NULL OR total_quantity <= 0"),
)


def evaluate_rules(
    df: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per rule and `by` group, with `rule_name`, `observed` and `passed`.

    Failed rules and null metrics are reported in the result and do not raise.
    """
    if not rules:
        raise ValueError("name at least one rule")
    outcomes = []
    for rule in rules:
        observed = rule.metric(df).cast("long")
        passed = coalesce(rule.passes(observed), lit(False))
        outcomes.append(
            struct(
                lit(rule.name).alias("rule_name"),
                observed.alias("observed"),
                passed.alias("passed"),
            )
        )
    results = df.groupBy(*by).agg(array(*outcomes).alias("outcomes"))
    return results.select(*by, inline("outcomes"))


def profile_columns(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return exact row, null and distinct counts for each `by` group and non-grouping column."""
    string_cols = [
        col(quoted(c)).cast("string").alias(c) for c in df.columns if c not in by
    ]
    return (
        df.unpivot(list(by), string_cols, "column_name", "value")
        .groupBy(*by, "column_name")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(value IS NULL) AS null_count"),
            expr("count(DISTINCT value) AS distinct_count"),
        )
    )
