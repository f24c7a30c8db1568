"""Pearson correlations between sparse series, using pairwise-complete observations."""

from collections.abc import Sequence
from math import ceil

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, xxhash64

from indexledger.operators import moments

cloudpickle.register_pickle_by_value(moments)


def pairwise_correlations(
    df: DataFrame, observation_keys: Sequence[str], series_per_block: int = 400
) -> DataFrame:
    """Correlate each pair of `series` (string IDs), given one integer `value` per observation.

    Returns `a` < `b`, `observation_count` and `correlation`, which is null for a constant series.
    Observations are shuffled as vectors rather than exploded into pairs, and each task reduces its
    vectors to partial sums. The sums are exact integers, so partitioning cannot affect the result.

    Series are hashed into blocks so that the largest observation has about `series_per_block` in
    each, and a vector covers two blocks. `df` is read twice and should be materialized.
    """
    max_series_count = (
        df.groupBy(*observation_keys).count().agg(F.max("count")).first()[0] or 1
    )
    num_blocks = ceil(max_series_count / series_per_block)
    vectors = (
        df.withColumn("block", pmod(xxhash64("series"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
        .groupBy(
            *observation_keys,
            expr("least(block, partner) AS low"),
            expr("greatest(block, partner) AS high"),
        )
        .agg(expr("""collect_list(
                    struct(series, bigint(value) AS value, int(sign(block - partner)) AS side)
                ) AS entries"""))
    )
    schema = ", ".join(
        ["a string", "b string", *(f"{s} decimal(38)" for s in moments.SUM_NAMES)]
    )
    return (
        vectors.select("entries")
        .mapInArrow(moments.pairwise_sums, schema)
        .groupBy("a", "b")
        .agg(*(F.sum(name).alias(name) for name in moments.SUM_NAMES))
        .selectExpr(
            "a",
            "b",
            "bigint(n) AS observation_count",
            """try_divide(
                double(n * sum_ab - sum_a * sum_b),
                sqrt(double(n * sum_aa - sum_a * sum_a) * double(n * sum_bb - sum_b * sum_b))
            ) AS correlation""",
        )
    )
