"""Per-task partial sums for a correlation matrix, computed with matrix products."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SUM_NAMES = ("n", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")
# Exponents (i, j) such that the matching entry of SUM_NAMES is sum(a**i * b**j).
_POWERS = ((0, 0), (1, 0), (0, 1), (2, 0), (0, 2), (1, 1))
# Batches of observations are split in half until their matrices have at most this many cells.
_MAX_CELLS = 1_000_000


def pairwise_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate lists of (series, integer value, side) into exact sums per series pair `a` < `b`.

    Within a list, side 0 entries are paired with each other, and side -1 entries with side 1.
    """
    for batch in batches:
        sides = pc.list_element(batch.column(0), 0).field("side")
        for mask in (pc.equal(sides, 0), pc.not_equal(sides, 0)):
            yield from _compute_pairwise_sums(batch.column(0).filter(mask))


def _compute_pairwise_sums(observations: pa.ListArray) -> Iterator[pa.RecordBatch]:
    entries = observations.flatten()
    names = entries.field("series").to_numpy(zero_copy_only=False)
    series, col_indices = np.unique(names, return_inverse=True)
    count = len(observations)
    if count > 1 and max(count, len(series)) * len(series) > _MAX_CELLS:
        yield from _compute_pairwise_sums(observations[: count // 2])
        yield from _compute_pairwise_sums(observations[count // 2 :])
        return

    entry_values = entries.field("value").to_numpy()
    # Doubles multiply fastest and are exact up to 2**53. Beyond that, fall back to Python integers.
    fits_doubles = int(np.abs(entry_values).max(initial=0)) ** 2 * count < 2**53
    row_indices = np.repeat(np.arange(count), observations.value_lengths().to_numpy())
    sides = entries.field("side").to_numpy()

    def build_power_matrices(mask: np.ndarray) -> list[np.ndarray]:
        values, present = np.zeros(
            (2, count, len(series)), float if fits_doubles else object
        )
        cells = row_indices[mask], col_indices[mask]
        values[cells], present[cells] = entry_values[mask], 1
        return [present, values, values**2]

    left = build_power_matrices(sides <= 0)
    right = build_power_matrices(sides >= 0)

    def sum_products(power_of_a: int, power_of_b: int) -> np.ndarray:
        sums = left[power_of_a].T @ right[power_of_b]
        return sums + right[power_of_a].T @ left[power_of_b] if sides.any() else sums

    matrices = [sum_products(*powers) for powers in _POWERS]
    a, b = np.nonzero(np.triu(matrices[0], 1))
    yield pa.record_batch(
        [
            pa.array(series[a], pa.string()),
            pa.array(series[b], pa.string()),
            *(
                pa.array(map(int, matrix[a, b]), pa.decimal128(38))
                for matrix in matrices
            ),
        ],
        names=["a", "b", *SUM_NAMES],
    )
