"""Group by arbitrary columns and apply aggregate functions specified by name."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide
from pyspark.sql.types import IntegralType, StructField

from indexledger.operators.groups import exact_median, join_null_safe, most_common
from indexledger.schemas import quoted

# Spark's single-argument aggregates that never buffer an entire group in memory.
_BUILT_IN_AGGREGATES = frozenset("""
    any_value approx_count_distinct avg bit_and bit_or bit_xor bool_and bool_or count count_distinct
    count_if countDistinct every first first_value kurtosis last last_value max mean min product
    skewness some std stddev stddev_pop stddev_samp sum sum_distinct try_avg try_sum var_pop
    var_samp variance
    """.split())
# Spark's versions of these buffer the entire group, so they are computed in separate passes.
_DISTRIBUTED_AGGREGATES = {"median": exact_median, "mode": most_common}

AGGREGATE_NAMES = frozenset(
    {*_BUILT_IN_AGGREGATES, *_DISTRIBUTED_AGGREGATES, "exact_sum"}
)


class Aggregate(NamedTuple):
    """An aggregation spec: input column, function name and alias (default `<function>_<column>`).

    The column `*` refers to the whole row, as in `count(*)`. In addition to Spark's functions,
    `exact_sum` sums integers without 64-bit overflow.
    """

    column: str
    function: str
    alias: str | None = None

    @property
    def name(self) -> str:
        """The name of the result column."""
        return self.alias or f"{self.function}_{self.column}"


def aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[tuple]
) -> DataFrame:
    """Apply `Aggregate` specs and return one row per group, or exactly one row if `keys` is empty."""
    specs = [Aggregate(*spec) for spec in aggregates]
    if not specs:
        raise ValueError("name at least one aggregate")
    if unknown := sorted({spec.function for spec in specs} - AGGREGATE_NAMES):
        raise ValueError(
            f"unknown aggregates {unknown}; choose from {sorted(AGGREGATE_NAMES)}"
        )

    # Temporary aliases keep names such as `Qtde. Teórica` from being parsed as nested fields.
    input_cols = dict.fromkeys([*keys, *(spec.column for spec in specs)])
    aliases = {
        column: f"input_{position}" for position, column in enumerate(input_cols)
    }
    key_cols = [aliases[key] for key in keys]
    df = df.selectExpr(
        *(
            f"{1 if column == '*' else quoted(column)} AS {name}"
            for column, name in aliases.items()
        )
    )
    output_specs = {f"result_{position}": spec for position, spec in enumerate(specs)}

    single_pass_exprs = [
        _aggregate_expression(spec.function, df.schema[aliases[spec.column]]).alias(
            name
        )
        for name, spec in output_specs.items()
        if spec.function not in _DISTRIBUTED_AGGREGATES
    ]
    agg_df = df.groupBy(*key_cols).agg(count("*"), *single_pass_exprs)
    for name, spec in output_specs.items():
        if agg_func := _DISTRIBUTED_AGGREGATES.get(spec.function):
            column = aliases[spec.column]
            if key_cols:
                agg_df = join_null_safe(
                    agg_df, agg_func(df, key_cols, column, name), key_cols, "left"
                )
            else:
                global_df = agg_func(
                    df.withColumn("whole", lit(True)), ["whole"], column, name
                )
                agg_df = agg_df.withColumn(name, global_df.select(name).scalar())
    return agg_df.select(*key_cols, *output_specs).toDF(
        *keys, *(spec.name for spec in specs)
    )


def _aggregate_expression(function_name: str, field: StructField) -> Column:
    values = col(field.name)
    exact_sum = F.sum(values.cast("decimal(38,0)"))
    if function_name == "exact_sum":
        return exact_sum
    # Spark's built-in mean accumulates in doubles, which loses precision on large integers.
    if function_name in ("avg", "mean", "try_avg") and isinstance(
        field.dataType, IntegralType
    ):
        return try_divide(exact_sum.cast("double"), count(values))
    return getattr(F, function_name)(values)
