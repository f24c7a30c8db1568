"""Hamming-distance self-join of 64-bit values using anchor points (Afrati et al., ICDT 2014).

The anchors are the Hamming codewords on bits 1 to 63; bit 0 is excluded from the join key. The
code is perfect: each value is within one bit of exactly one anchor, its `home`. Replicating a value
to every anchor within 1 + d bits therefore finds all values at most d bits away. At most 128
distinct values share a home anchor, which bounds skew and comparisons per anchor for any input.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import combinations
from operator import xor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_count, broadcast, col, explode, expr, shiftleft
from pyspark.sql.types import StructType

from indexledger.session import create_small_df

COVERING_RADIUS = 1
# A value has 32 candidate anchors at distance 1, 652 at distance 2 and about 10,000 at distance 3.
MAX_DISTANCE = 3


def find_hamming_pairs(df: DataFrame, column: str, max_distance: int) -> DataFrame:
    """Find all pairs `a`, `b` of the distinct longs in `column` within `max_distance` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    anchored_values = (
        df.select(col(column).alias("value"))
        .withColumn("syndrome", _syndrome(col("value")))
        .withColumn("home", expr("(value ^ shiftleft(1L, syndrome)) & -2L"))
    )
    build_side = anchored_values.selectExpr("home AS anchor", "value AS a")
    flip_masks = _anchor_flip_masks(df.sparkSession, COVERING_RADIUS + max_distance)
    probe_side = (
        anchored_values.join(broadcast(flip_masks), "syndrome")
        .select("value", "home", explode("flips").alias("flip"))
        .withColumn("anchor", expr("(value ^ flip) & -2L"))
        # A pair would match at both home anchors, so keep only the smaller to avoid duplicates.
        .filter("anchor <= home")
        .selectExpr("anchor", "value AS b")
    )
    # The build side is much smaller, so hint a shuffle hash join to avoid sorting the probe side.
    candidates = probe_side.join(build_side.hint("shuffle_hash"), "anchor")
    same_home_anchor = f"bit_count((b ^ anchor) & -2L) <= {COVERING_RADIUS}"
    matches = candidates.filter(
        f"bit_count(a ^ b) <= {max_distance} AND (a < b OR NOT {same_home_anchor})"
    )
    return matches.select("a", "b")


def _syndrome(value: Column) -> Column:
    """Return the XOR of all set bit positions: 0 for an anchor, otherwise the bit to flip."""

    def parity(bit_index: int) -> Column:
        parity_mask = _bit_mask(
            position for position in range(64) if position >> bit_index & 1
        )
        return bit_count(value.bitwiseAND(parity_mask)) % 2

    return sum(shiftleft(parity(bit_index), bit_index) for bit_index in range(6))


def _anchor_flip_masks(spark: SparkSession, radius: int) -> DataFrame:
    """Map each of the 64 syndromes to all XOR masks of up to `radius` bits that yield an anchor."""
    masks: dict[int, list[int]] = {}
    for num_bits in range(radius + 1):
        for positions in combinations(range(1, 64), num_bits):
            masks.setdefault(reduce(xor, positions, 0), []).append(_bit_mask(positions))
    return create_small_df(
        spark, masks.items(), StructType.fromDDL("syndrome int, flips array<long>")
    )


def _bit_mask(positions: Iterable[int]) -> int:
    """Return a signed long with the given bit positions set."""
    return int.from_bytes(
        sum(1 << position for position in positions).to_bytes(8), signed=True
    )
