"""Pack documents into training sequences without splitting those that fit (Ding et al., ICML 2024).

Best-fit decreasing treats pieces of equal length as interchangeable, so it can run on a histogram
of lengths (Krell et al., 2021). The sizes of the histogram and the packing plan are bounded by the
sequence length, regardless of the number of documents. Each piece is then assigned to a planned
slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from indexledger.llm.ranks import hash_fraction, with_group_rank
from indexledger.schemas import LONG, build_schema
from indexledger.session import materialize, create_small_df


class SlotRun(NamedTuple):
    """Slots for `pieces` equal-length pieces in consecutive sequences, `per_sequence` in each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """A range of consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    number: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotRun]:
    """Yield best-fit decreasing slot assignments for a histogram of piece lengths.

    Sequences with identical layouts are processed as ranges. Each length splits at most one range
    and opens at most one, so the number of ranges does not depend on the counts.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    sorted_ranges: list[_SequenceRange] = []
    next_id = 0
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            best_fit_index = bisect_left(sorted_ranges, (length,))
            if best_fit_index < len(sorted_ranges):
                free_space, first_id, n_sequences = sorted_ranges.pop(best_fit_index)
            else:
                free_space, first_id = capacity, next_id
                n_sequences = -((n_placed - count) // (capacity // length))
                next_id += n_sequences
            # A sequence remains the best fit until no more pieces of this length fit in it.
            per_sequence = min(free_space // length, count - n_placed)
            n_filled = min(n_sequences, (count - n_placed) // per_sequence)
            yield SlotRun(
                length,
                n_placed,
                n_filled * per_sequence,
                first_id,
                per_sequence,
                capacity - free_space,
            )
            n_placed += n_filled * per_sequence
            insort(
                sorted_ranges,
                _SequenceRange(free_space - per_sequence * length, first_id, n_filled),
            )
            if n_filled < n_sequences:
                insort(
                    sorted_ranges,
                    _SequenceRange(
                        free_space, first_id + n_filled, n_sequences - n_filled
                    ),
                )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both zero-based and contiguous.

    `pieces` must have `doc_key`, `piece` and a `length` from 1 to `capacity`, as produced by
    `token_pieces`. Other columns are preserved, except that existing `sequence_id` and `offset`
    columns are replaced. Pieces of equal length are assigned to slots in a pseudo-random order that
    is independent of partitioning, and duplicate rows each get their own slot.
    """
    materialized = materialize(
        pieces.drop("sequence_id", "offset").select(
            "length",
            hash_fraction("doc_key", "piece").alias("turn"),
            struct("*").alias("row"),
        ),
        "pieces",
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    plan_schema = build_schema(**dict.fromkeys(SlotRun._fields, LONG))
    plan = create_small_df(
        pieces.sparkSession, plan_slots(histogram, capacity), plan_schema
    )
    return (
        with_group_rank(materialized, ["length"], "turn", ["row.doc_key", "row.piece"])
        .join(broadcast(plan), "length")
        .withColumn("slot", expr("rank - first_rank"))
        .filter("0 <= slot AND slot < pieces")
        .selectExpr(
            "row.*",
            "first_sequence + slot DIV per_sequence AS sequence_id",
            "first_offset + slot % per_sequence * length AS `offset`",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, with piece `offsets` and `doc_ids` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_key.doc_id", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.offset").alias("offsets"),
            col("parts.doc_id").alias("doc_ids"),
        )
    )
