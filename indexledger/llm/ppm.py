"""A pretrained byte-level model using prediction by partial matching (Moffat's PPMC, 1990).

Each byte is predicted from its longest preceding context. If the byte is unseen in that context,
the model escapes to the next shorter one, with an escape weight equal to the number of distinct
bytes seen. Those bytes are then excluded, since the longer context would have encoded them. After
the empty context, the model falls back to a uniform distribution over the remaining bytes.

The counts form a trie of reversed contexts. An n-gram (a context and its next byte) is packed into
one integer with the next byte least significant, so masking off the highest byte gives the parent
node. The top two levels are broadcast. Each subtree below them has at most 256 ** (order - 1)
n-grams and is processed by a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright

from indexledger.llm.feature_sums import sum_by_key

MAX_ORDER = 4
# This byte never occurs in UTF-8. It pads the initial context and is the end-of-text marker.
BOUNDARY = b"\xff"


def byte_ngrams(text: bytes, order: int) -> np.ndarray:
    """Return an n-gram with `order` bytes of context for each byte and the end-of-text marker."""
    padded = BOUNDARY * 7 + text + BOUNDARY
    return np.ndarray(len(text) + 1, ">i8", padded, strides=(1,)) & _ngram_mask(order)


def score_ngrams(counts: DataFrame, order: int) -> DataFrame:
    """Return each n-gram's `feature`, `uses` and `score`, which is log10 P(byte | context).

    `counts` must have the output schema of `count_features`; the model is fitted on the `trained`
    counts only. `counts` is read twice and should be materialized.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    bigram_counts = (
        counts.groupBy(col("feature").bitwiseAND(_ngram_mask(1)))
        .sum("trained")
        .toArrow()
    )
    broadcast_bigrams = counts.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in bigram_counts.columns]
    )

    def score_subtree(subtree: pa.Table) -> pa.Table:
        subtree_counts = [subtree["feature"].to_numpy(), subtree["trained"].to_numpy()]
        levels = [
            _ngram_counts_for_order(
                *(broadcast_bigrams.value if depth < 2 else subtree_counts), depth
            )
            for depth in range(order + 1)
        ]
        scores = pa.array(_log_probabilities(subtree_counts[0], levels))
        return subtree.select(["feature", "uses"]).append_column("score", scores)

    context_suffix = shiftright("feature", 8).bitwiseAND(0xFFFF)
    return (
        counts.withColumn("subtree", context_suffix)
        .groupBy("subtree")
        .applyInArrow(score_subtree, "feature long, uses long, score double")
    )


def _ngram_mask(order: int) -> int:
    return 256 ** (order + 1) - 1


def _ngram_counts_for_order(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted observed n-grams of the given order and their counts."""
    return sum_by_key(ngrams[counts > 0] & _ngram_mask(order), counts[counts > 0])


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the value for each query key, or 0 if it is missing from the sorted `keys`."""
    indices = np.searchsorted(keys, query_keys)
    return np.append(values, 0)[indices] * (np.append(keys, -1)[indices] == query_keys)


def _log_probabilities(ngrams: np.ndarray, levels: list[tuple]) -> np.ndarray:
    """Compute log10 probabilities of all n-grams, backing off from the longest context to order 0."""
    scores = np.zeros(len(ngrams))
    pending = np.ones(len(ngrams), bool)
    excluded_count = excluded_bytes = 0
    for order in reversed(range(len(levels))):
        observed, counts = levels[order]
        suffixes = ngrams & _ngram_mask(order)
        # For each byte observed in this context, look up its count in the next shorter context.
        parent_counts = (
            _look_up(*levels[order - 1], observed & _ngram_mask(order - 1))
            if order
            else counts
        )
        total, distinct, parent_total = (
            _look_up(*sum_by_key(observed >> 8, values), suffixes >> 8)
            for values in (counts, np.ones_like(counts), parent_counts)
        )
        count = _look_up(observed, counts, suffixes)
        escapes = distinct - excluded_bytes
        # Skip contexts that contain only excluded bytes, with no escape penalty.
        active = pending & (escapes > 0)
        weight = np.where(count > 0, count, escapes)
        scores[active] += np.log10(
            weight[active] / (total - excluded_count + escapes)[active]
        )
        pending &= count == 0
        excluded_count = parent_total
        excluded_bytes = distinct
    scores[pending] -= np.log10(256 - excluded_bytes[pending])
    return scores
