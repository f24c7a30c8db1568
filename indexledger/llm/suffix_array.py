"""Suffix sorting of many strings using the difference cover modulo 3.

This is DC3 (Kärkkäinen, Sanders and Burkhardt, JACM 2006) in its distributed form (Kulla and
Sanders, 2007). The triples at positions 1 and 2 modulo 3 (the sample) are sorted and given
lexicographic names. The strings of these names are sorted recursively, which ranks the sampled
suffixes. For any two suffixes, a shift of at most two symbols puts both in the sample, so all
suffixes can then be merged with constant-time comparisons.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from indexledger.session import materialize, get_shuffle_partitions

# Sentinel that terminates every string and may also occur within one. Common prefixes stop at it.
END = 0

# Suffix row layout: string id, position, sample ranks at offsets 0, 1 and 2, leading symbols.
_STRING, _POSITION, _RANKS, _SYMBOLS = 0, 1, 2, 5
# The shift that puts two suffixes both in the sample, indexed by their positions modulo 3.
_SHIFT = np.array([[1, 1, 2], [1, 0, 0], [2, 0, 0]])
_SUFFIXES_PER_RANGE = 250_000
_SAMPLES_PER_RANGE = 16
# Caps the collected sample and the broadcast splitters. Past this limit, ranges grow instead.
_MAX_RANGES = 1 << 17


def sort_suffixes(strings: DataFrame, depth: int) -> DataFrame:
    """Rank suffixes by their first `depth` symbols and compute longest common prefix (LCP) lengths.

    `strings` is a materialized DataFrame with a unique long id `string` and its `symbols`, an array
    of longs that are `END` or positive. The result has a row per suffix with its `string`,
    `position`, a unique but non-consecutive `rank`, and `shared`, its LCP length with an adjacent
    suffix, capped at `depth`. A suffix at a partition boundary has extra rows with a null rank. The
    maximum `shared` over a suffix's rows is its LCP length with any other suffix.
    """
    return _sort(strings, depth, compared=depth)


def _sort(strings: DataFrame, depth: int, compared: int) -> DataFrame:
    sample = _rank_triples(strings)
    if depth > 3:
        ranked = _sort(
            materialize(sample, "triple-names"), math.ceil(depth / 3), compared=0
        )
        sample = _collect_symbols(ranked.filter("rank IS NOT NULL"), "position", "rank")
    with_ranks = strings.join(sample.withColumnRenamed("symbols", "ranks"), "string")
    return _sample_sort(materialize(with_ranks, "sample-ranks"), compared)


def _sample_index(position: Column) -> Column:
    """Return a position's index in the sample, where positions 1 mod 3 precede those 2 mod 3."""
    n_mod1 = floor((size("symbols") + 2) / 3)
    return (floor(position / 3) + when(position % 3 == 2, n_mod1).otherwise(0)).cast(
        "int"
    )


def _symbol(offset: int) -> Column:
    return coalesce(get("symbols", col("position") + offset), lit(END))


def _rank_triples(strings: DataFrame) -> DataFrame:
    """Replace each string's sampled triples with order-preserving integer names.

    The position past the end is included so that both halves of the sample end in a padded triple.
    """
    triple = {f"symbol_{offset}": _symbol(offset) for offset in range(3)}
    triples = (
        strings.withColumn("position", explode(sequence(lit(0), size("symbols"))))
        .filter("position % 3 > 0")
        .withColumns(triple)
        .select("string", _sample_index(col("position")).alias("index"), *triple)
    )
    ordered = triples.select(*triple).distinct().orderBy(*triple)
    # Range partition bounds are sampled, so materialize the names to keep them stable on retries.
    names = materialize(
        ordered.withColumn("name", monotonically_increasing_id() + 1), "triples"
    )
    return _collect_symbols(triples.join(names, list(triple)), "index", "name")


def _collect_symbols(df: DataFrame, order_col: str, symbol_col: str) -> DataFrame:
    sorted_entries = sort_array(collect_list(struct(order_col, symbol_col)))
    return df.groupBy("string").agg(sorted_entries[symbol_col].alias("symbols"))


def _sample_sort(strings: DataFrame, compared: int) -> DataFrame:
    """Sort the suffixes with a distributed sample sort.

    Spark's built-in sort cannot be used because no single key orders all three residue classes.
    """
    spark = strings.sparkSession
    ranks = [get("ranks", _sample_index(col("position") + shift)) for shift in range(3)]
    symbols = [_symbol(offset) for offset in range(max(compared, 2))]
    suffix = array("string", "position", *map(zeroifnull, ranks), *symbols).alias(
        "suffix"
    )
    width = _SYMBOLS + len(symbols)
    positions = strings.select("*", posexplode("symbols").alias("position", "symbol"))

    n_suffixes = strings.agg(F.sum(size("symbols"))).first()[0] or 0
    n_ranges = min(
        max(n_suffixes // _SUFFIXES_PER_RANGE, get_shuffle_partitions(spark)),
        _MAX_RANGES,
    )
    step = n_suffixes // (n_ranges * _SAMPLES_PER_RANGE) + 1
    sampled = positions.filter(xxhash64("string", "position") % step == 0).select(
        suffix
    )
    samples = _to_matrix(sampled.toArrow()["suffix"].combine_chunks(), width)
    splitters = spark.sparkContext.broadcast(
        samples[_merged_order(samples)][::_SAMPLES_PER_RANGE]
    )

    def assign_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            range_ids = _count_before(
                splitters.value, _to_matrix(batch["suffix"], width)
            )
            yield batch.append_column("range", pa.array(range_ids))

    def merge_range(key: tuple, table: pa.Table) -> pa.Table:
        range_id = key[0].as_py()
        boundaries = splitters.value[max(range_id - 1, 0) : range_id + 2]
        local_suffixes = _to_matrix(table["suffix"].combine_chunks(), width)
        return _rank_range(range_id, local_suffixes, boundaries, compared)

    return (
        positions.select(suffix)
        .mapInArrow(assign_ranges, "suffix array<long>, range long")
        .groupBy("range")
        .applyInArrow(merge_range, "string long, position long, rank long, shared long")
    )


def _to_matrix(suffixes: pa.ListArray, width: int) -> np.ndarray:
    return suffixes.flatten().to_numpy().reshape(-1, width)


def _rank_range(
    range_id: int, local_suffixes: np.ndarray, boundaries: np.ndarray, compared: int
) -> pa.Table:
    """Rank one range's suffixes, using the boundary splitters to represent the adjacent ranges."""
    external_splitters = [
        row
        for row in boundaries
        if not (local_suffixes[:, :_RANKS] == row[:_RANKS]).all(axis=1).any()
    ]
    suffixes = np.vstack([local_suffixes, *external_splitters])
    order = _merged_order(suffixes)
    prefixes = suffixes[order, _SYMBOLS : _SYMBOLS + compared]
    is_match = (prefixes[1:] == prefixes[:-1]) & (prefixes[1:] != END)
    lcp_lengths = np.logical_and.accumulate(is_match, axis=1).sum(axis=1)
    return pa.table(
        {
            "string": suffixes[order, _STRING],
            "position": suffixes[order, _POSITION],
            "rank": pa.array(
                (range_id << 32) + np.arange(len(order)),
                mask=order >= len(local_suffixes),
            ),
            "shared": np.maximum(np.append(lcp_lengths, 0), np.append(0, lcp_lengths)),
        }
    )


def _merged_order(suffixes: np.ndarray) -> np.ndarray:
    """Sort sampled suffixes by rank and the rest by symbol and rank; return the merged indices."""
    in_sample = suffixes[:, _POSITION] % 3 > 0
    sampled = np.flatnonzero(in_sample)
    unsampled = np.flatnonzero(~in_sample)
    sampled = sampled[np.lexsort(_sort_keys(suffixes[sampled], 0))]
    unsampled = unsampled[np.lexsort(_sort_keys(suffixes[unsampled], 1))]
    return np.insert(
        sampled, _count_before(suffixes[sampled], suffixes[unsampled]), unsampled
    )


def _sort_keys(suffixes: np.ndarray, shift: np.ndarray | int) -> list[np.ndarray]:
    """Return the sort keys for suffixes that are in the sample after `shift` symbols.

    Keys are listed least significant first. Ties are broken by string id and position, which avoids
    skew by spreading the occurrences of a very frequent prefix over many ranges.
    """
    return [
        suffixes[:, _POSITION],
        suffixes[:, _STRING],
        suffixes[np.arange(len(suffixes)), _RANKS + shift],
        suffixes[:, _SYMBOLS + 1] * (shift > 1),
        suffixes[:, _SYMBOLS] * (shift > 0),
    ]


def _precedes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    shift = _SHIFT[left[:, _POSITION] % 3, right[:, _POSITION] % 3]
    is_less = np.zeros(len(left), bool)
    for left_key, right_key in zip(_sort_keys(left, shift), _sort_keys(right, shift)):
        is_less = (left_key < right_key) | ((left_key == right_key) & is_less)
    return is_less


def _count_before(sorted_suffixes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Count how many of `sorted_suffixes` precede each suffix, using binary search."""
    low = np.zeros(len(suffixes), np.int64)
    high = np.full(len(suffixes), len(sorted_suffixes))
    while (active := np.flatnonzero(low < high)).size:
        middle = (low[active] + high[active]) // 2
        is_before = _precedes(sorted_suffixes[middle], suffixes[active])
        low[active[is_before]] = middle[is_before] + 1
        high[active[~is_before]] = middle[~is_before]
    return low
