"""Per-group operations that stay distributed when the data is skewed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    explode,
    expr,
    lit,
    median,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from indexledger.schemas import quoted
from indexledger.session import materialize, get_shuffle_partitions

# Maximum group size for a single task. Larger groups are split.
MAX_GROUP_ROWS = 250_000
# Up to this many matches per row, a join's input size is a good enough proxy for its output size.
_LOW_FANOUT_THRESHOLD = 50
# Maximum number of 64-bit words in a broadcast key bitmap.
_BITMAP_WORDS = 2**18


def join_null_safe(
    rows: DataFrame, per_group: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `per_group` to `rows` on `keys`, treating null keys as equal.

    A null-safe join does not share its partitioning with any upstream or downstream aggregation.
    This allows adaptive query execution to split a skewed key when the join is not broadcast.
    """
    key_aliases = {key: f"_group_{position}" for position, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = rows.join(
        per_group.withColumnsRenamed(key_aliases), expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `rows` to the keys in `keys_df` without shuffling `rows`; may keep false positives.

    Use before a selective join. The keys are hashed into a bounded bitmap that can always be
    broadcast; more keys only increase the false positive rate.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    word = f"pmod(shiftright({key_hash}, 6), {_BITMAP_WORDS}) AS _word"
    bit = f"shiftleft(1L, int({key_hash} & 63)) AS _bit"
    bitmap = (
        keys_df.selectExpr(word, bit)
        .groupBy("_word")
        .agg(expr("bit_or(_bit) AS _bits"))
    )
    joined = rows.selectExpr("*", word, bit).join(broadcast(bitmap), "_word")
    return joined.filter("(_bits & _bit) <> 0").drop("_word", "_bit", "_bits")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window that would put each group in one task."""
    return join_null_safe(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `count` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit within each task before the shuffle, so a skewed group stays small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {count}")


def has_large_group(rows: DataFrame, keys: Sequence[str], max_group_rows: int) -> bool:
    """Return whether any group has more than `max_group_rows` rows. Triggers a Spark job."""
    sizes = rows.groupBy(*keys).agg(expr("count(*) AS _rows"))
    return not sizes.filter(f"_rows > {max_group_rows}").isEmpty()


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per join key.

    Adaptive query execution sees only a join's input size, not its fan-out. If a check finds high
    fan-out, the left rows of each hot key are salted into buckets and its right rows are
    replicated to every bucket, so the buckets can be joined in separate tasks.
    """
    keys = list(keys)
    if not has_large_group(right, keys, _LOW_FANOUT_THRESHOLD):
        return left.join(right, keys)

    num_partitions = get_shuffle_partitions(left.sparkSession)
    hot_keys = materialize(
        left.groupBy(keys)
        .agg(expr("count(*) AS _left"))
        .join(right.groupBy(keys).agg(expr("count(*) AS _right")), keys)
        .selectExpr(
            *keys,
            f"least(ceil(_left / {max_group_rows} * _right), {num_partitions}) AS _pieces",
        )
        .filter("_pieces > 1"),
        "hot-keys",
    )

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        salted = join_null_safe(rows, hot_keys, keys, "left").withColumn("_piece", salt)
        return salted.drop("_pieces").repartition(num_partitions, *keys, "_piece")

    num_buckets = expr("coalesce(_pieces, 1)")
    left_salt = pmod(xxhash64(*left.columns), num_buckets)
    right_salts = explode(sequence(lit(0), num_buckets - 1))
    joined = add_salt(left, left_salt).join(
        add_salt(right, right_salts), [*keys, "_piece"]
    )
    return joined.drop("_piece")


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add running sums of non-null values per group. Summing 1 gives a row number.

    `order_by` must have no ties within a group. If any group is too large for one task, the rows
    are range-partitioned and each partition's sums are offset by the preceding partitions' totals.
    """
    rows = materialize(rows, "ordered-groups")
    if not has_large_group(rows, keys, max_group_rows):
        return _with_window_sums(rows, keys, order_by, sums)

    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *keys, *order_by
    )
    # Range boundaries are sampled, so materialize to keep the partitions stable across retries.
    sliced = materialize(
        partitioned.withColumn("_slice", spark_partition_id()), "slices"
    )
    slice_key = [*keys, "_slice"]
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sliced.groupBy(*slice_key).agg(
        *(
            F.sum(F.sum(value)).over(offset_window).alias(f"_{name}")
            for name, value in sums.items()
        )
    )
    return (
        join_null_safe(
            _with_window_sums(sliced, slice_key, order_by, sums), offsets, slice_key
        )
        .withColumns({name: col(name) + zeroifnull(f"_{name}") for name in sums})
        .drop("_slice", *(f"_{name}" for name in sums))
    )


def _with_window_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: F.sum(value).over(window) for name, value in sums.items()}
    )


def exact_median(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    name: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute the median of `column`, as `name`, for each group that has a non-null value.

    Spark's built-in median holds all of a group's values in one task, so it is used only if no
    group is too large. Otherwise the median is derived from cumulative counts of distinct values.
    """
    values = rows.select(*keys, col(column).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    if not has_large_group(values, keys, max_group_rows):
        return values.groupBy(*keys).agg(median("_value").alias(name))

    value_counts = values.groupBy(*keys, "_value").agg(expr("count(*) AS _copies"))
    ranked = with_running_sums(
        value_counts, keys, ["_value"], {"_upto": col("_copies")}, max_group_rows
    )
    sizes = values.groupBy(*keys).agg(expr("count(*) AS _size"))
    return (
        join_null_safe(ranked, sizes, keys)
        .filter("2 * (_upto - _copies) <= _size AND _size <= 2 * _upto")
        .groupBy(*keys)
        .agg(avg(col("_value").cast("double")).alias(name))
    )


def most_common(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    name: str,
    count: str | None = None,
) -> DataFrame:
    """Return the mode of each group's non-null values as `name`, taking the smallest on ties.

    If `count` is given, a column of that name holds the value's frequency.
    """
    modes = (
        rows.select(*keys, col(column).alias("_value"))
        .filter("_value IS NOT NULL")
        .groupBy(*keys, "_value")
        .agg(expr("-count(*) AS _rarity"))
        .groupBy(*keys)
        .agg(expr("min(struct(_rarity, _value)) AS _winner"))
    )
    count_cols = [(-col("_winner._rarity")).alias(count)] if count else []
    return modes.select(*keys, col("_winner._value").alias(name), *count_cols)
