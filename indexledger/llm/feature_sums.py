"""Count text features and score texts against a weight table too large to broadcast.

A feature is a 64-bit integer, such as a word hash or a byte n-gram. Both steps exploit the heavy
skew in feature frequencies: counts are pre-aggregated within each task before the shuffle, and the
weights of the most frequent features are broadcast, so only rare features need a join.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from indexledger.session import materialize

Extractor = Callable[[bytes], np.ndarray]

# Per-task limits: features buffered before aggregating, and counts buffered before flushing.
_GATHER_BATCH_SIZE = 1 << 20
_MAX_BUFFERED_FEATURES = 1 << 21


class WeightTable(NamedTuple):
    """A feature extractor and materialized `rows` of `feature`, `uses` and numeric weights."""

    extract: Extractor
    rows: DataFrame

    @property
    def weights(self) -> list[str]:
        """The names of the weight columns."""
        return [name for name in self.rows.columns if name not in ("feature", "uses")]


def count_features(texts: DataFrame, extract: Extractor) -> DataFrame:
    """Count occurrences of each `feature` in all texts (`uses`) and training texts (`trained`).

    `texts` must have a binary `text` column and a boolean `training` column, both non-null.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = {training: _FeatureCounter(training) for training in (False, True)}
        for batch in batches:
            for text, training in zip(batch["text"], batch["training"].to_pylist()):
                yield from counters[training].add(extract(text.as_py()))
        for counter in counters.values():
            yield counter.drain()

    return (
        texts.select("text", "training")
        .mapInArrow(count_partition, "feature long, uses long, trained long")
        .groupBy("feature")
        .agg(F.sum("uses").alias("uses"), F.sum("trained").alias("trained"))
    )


def sum_weights(
    texts: DataFrame, tables: Sequence[WeightTable], max_broadcast: int
) -> DataFrame:
    """Replace the binary `text` with one column per weight, summed over the text's features.

    At most `max_broadcast` features per table are broadcast. The limit does not affect the sums.
    """
    other_cols = [name for name in texts.columns if name != "text"]
    partial_sums = [
        _sum_frequent_weights(t, max_broadcast).alias(f"_part{i}")
        for i, t in enumerate(tables)
    ]
    with_row_id = texts.select(*other_cols, *partial_sums).withColumn(
        "_row", monotonically_increasing_id()
    )
    joined = materialized = materialize(with_row_id, "partial-sums")
    totals = []
    for index, table in enumerate(tables):
        partial = col(f"_part{index}")
        rare_sums = (
            materialized.select("_row", explode(partial["rare"]).alias("feature"))
            .join(table.rows, "feature")
            .groupBy("_row")
            .agg(*(F.sum(name).alias(name) for name in table.weights))
        )
        joined = joined.join(rare_sums, "_row", "left")
        totals += [
            (partial[name] + zeroifnull(name)).alias(name) for name in table.weights
        ]
    return joined.select(*other_cols, *totals)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the values for each key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[group_starts], np.add.reduceat(values[order], group_starts)


class _FeatureCounter:
    """Accumulates feature counts within one task using bounded memory."""

    def __init__(self, training: bool) -> None:
        self.training = training
        self.features = self.counts = np.zeros(0, np.int64)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, features: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.waiting.append(features)
        self.n_waiting += len(features)
        if self.n_waiting >= _GATHER_BATCH_SIZE:
            self._count_waiting()
        if len(self.features) >= _MAX_BUFFERED_FEATURES:
            yield self.drain()

    def drain(self) -> pa.RecordBatch:
        self._count_waiting()
        columns = [self.features, self.counts, self.counts * self.training]
        self.features = self.counts = np.zeros(0, np.int64)
        return pa.record_batch(columns, names=["feature", "uses", "trained"])

    def _count_waiting(self) -> None:
        if self.waiting:
            features, counts = np.unique(
                np.concatenate(self.waiting), return_counts=True
            )
            self.features, self.counts = sum_by_key(
                np.append(self.features, features), np.append(self.counts, counts)
            )
            self.waiting, self.n_waiting = [], 0


def _most_frequent(df: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `uses`, using a histogram to avoid a sort."""
    bucket = floor(4 * log2("uses"))
    for bucket_id, count in sorted(df.groupBy(bucket).count().collect(), reverse=True):
        limit -= count
        if limit < 0:
            return df.where(bucket > bucket_id)
    return df


def _sum_frequent_weights(table: WeightTable, max_broadcast: int) -> Column:
    """Return a struct of weight sums over a text's frequent features, with the rest in `rare`."""
    extract = table.extract
    weight_cols = table.weights
    frequent = _most_frequent(table.rows, max_broadcast).drop("uses").toArrow()
    broadcast_weights = table.rows.sparkSession.sparkContext.broadcast(
        (
            pd.Index(frequent["feature"].to_numpy()),
            [frequent[name].to_numpy() for name in weight_cols],
        )
    )
    result_type = pa.struct(
        [
            *((name, pa.float64()) for name in weight_cols),
            ("rare", pa.list_(pa.int64())),
        ]
    )

    def sum_text_weights(text: bytes) -> tuple:
        feature_index, weights = broadcast_weights.value
        features = extract(text)
        indices = feature_index.get_indexer(features)
        matched_indices = indices[indices >= 0]
        return (
            *(float(weight[matched_indices].sum()) for weight in weights),
            features[indices < 0],
        )

    @arrow_udf(
        ", ".join([*(f"{name} double" for name in weight_cols), "rare array<long>"])
    )
    def frequent_sums(texts: pa.Array) -> pa.Array:
        return pa.array([sum_text_weights(text.as_py()) for text in texts], result_type)

    return frequent_sums("text")
