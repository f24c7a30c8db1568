"""Identify the language of a text with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector of hashed byte n-grams. Each language has
several centroids, because a single average of its scripts or registers may represent none of them.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count_distinct, create_map, lit, when

from indexledger.llm.arrow_rows import flat_map_rows
from indexledger.llm.documents import text_bytes, text_or_empty
from indexledger.llm.quantile_sketch import (
    RELATIVE_ERROR,
    build_sketches,
    estimate_quantiles,
)
from indexledger.llm.ranks import hash_fraction
from indexledger.session import materialize, repartition_if_small

UNDETERMINED = "und"
# Bounds the size of the broadcast model, at 128 KB per centroid.
MAX_CENTROIDS = 1024

_DIMENSION_BITS = 15
_DIMENSIONS = 1 << _DIMENSION_BITS
# Masks for the first one, two, three and four bytes of a little-endian word.
_GRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BYTES_PER_BATCH = 1 << 18
_NOT_LETTERS = (string.digits + string.punctuation + string.whitespace).encode()
_TO_SPACES = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))
_KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, a `centroids` matrix with one column per label, and a radius per language."""

    idf: np.ndarray
    centroids: np.ndarray
    labels: tuple[str, ...]
    radii: dict[str, float] = field(default_factory=dict)


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    radius_quantile: float = 0.99,
) -> LanguageModel:
    """Train a model on the rows with a non-null `lang` and at least one letter in `text`.

    Centroids are fitted with spherical k-means on at most `sample_per_language` distinct texts per
    language, sampled by smallest hash. Document frequencies and radii use all training rows: a
    language's radius is the `radius_quantile` quantile of the distances of the rows nearest to it.
    """
    labelled = docs.filter(col("lang").isNotNull() & _has_letter())
    labelled = labelled.select(col("lang").cast("string"), text_bytes().alias("text"))
    sampled = _sample_per_language(
        labelled, sample_per_language, MAX_CENTROIDS // centroids_per_language
    )
    labelled = repartition_if_small(labelled)
    idf = _inverse_document_frequencies(labelled)
    model = _fit_centroids(sampled, idf, centroids_per_language, sample_per_language)

    nearest = labelled.select(
        _nearest_centroid(labelled, model, col("text")).alias("nearest")
    )
    distances = nearest.selectExpr("nearest.lang", "1 - nearest.cosine AS distance")
    # Materialize first; otherwise pushdown of the sketch's filter would classify each text twice.
    sketches = build_sketches(
        materialize(distances, "centroid-distances"), ["lang"], "distance"
    )
    radii = estimate_quantiles(
        sketches, ["lang"], {"radius": radius_quantile}
    ).collect()
    return replace(
        model, radii={row.lang: row.radius / (1 - RELATIVE_ERROR) for row in radii}
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language, returning `doc_id`, `lang_pred`, `score` and `rejected`.

    The score is the cosine similarity to the nearest centroid, with ties broken by language name.
    A text is rejected if it falls outside that language's radius, as unknown languages do. If the
    text is null or has no letters, or the model has no languages, the prediction is `und` with
    score 0 and is rejected. Predictions depend only on the text.
    """
    texts = repartition_if_small(docs.select("doc_id", "text"))
    nearest = _nearest_centroid(texts, model, when(_has_letter(), text_bytes()))
    return texts.select("doc_id", nearest.alias("nearest")).selectExpr(
        "doc_id",
        "nearest.lang AS lang_pred",
        "nearest.cosine AS score",
        "nearest.rejected",
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _ngram_counts(text: bytes) -> np.ndarray:
    """Count n-grams per hash bucket after lowercasing and blanking ASCII digits and punctuation."""
    normalized = text.decode(errors="replace").lower().encode().translate(_TO_SPACES)
    ngrams = np.ndarray(
        len(normalized) + 1, "<u4", b" " + normalized + b"   ", strides=(1,)
    )
    counts = 0
    for start in range(0, len(ngrams), _BYTES_PER_BATCH):
        hashes = (
            ngrams[start : start + _BYTES_PER_BATCH].copy() & _GRAM_MASKS
        ) * _HASH_MULTIPLIER
        counts += np.bincount(
            (hashes >> (32 - _DIMENSION_BITS)).ravel(), minlength=_DIMENSIONS
        )
    return counts


def _tfidf_vector(text: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and weights of a text's L2-normalized TF-IDF vector, with sublinear TF."""
    counts = _ngram_counts(text)
    indices = np.flatnonzero(counts > 0)
    weights = (1 + np.log(counts[indices], dtype=np.float32)) * idf[indices]
    return indices, weights / np.linalg.norm(weights)


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_freqs = np.zeros(_DIMENSIONS + 1, np.int32)
        for text in (text for batch in batches for text in batch["text"]):
            doc_freqs[:-1] += _ngram_counts(text.as_py()) > 0
            doc_freqs[-1] += 1
        nonzero = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            [nonzero, doc_freqs[nonzero]], names=["dimension", "holders"]
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_partition, "dimension long, holders int"
    )
    indices, sums = partial_counts.groupBy("dimension").sum("holders").toArrow().columns
    doc_freqs = np.zeros(_DIMENSIONS + 1)
    doc_freqs[indices.to_numpy()] = sums.to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample rows by smallest `draw`, for a bit over `sample_size` distinct texts per language."""
    hashed = labelled.withColumn("draw", hash_fraction("text"))
    counts = hashed.groupBy("lang").agg(count_distinct("draw")).take(max_languages + 1)
    if len(counts) > max_languages:
        raise ValueError(
            f"over {max_languages} languages; use fewer centroids for each"
        )
    oversample_size = sample_size + 6 * math.sqrt(sample_size) + 30
    cutoffs = create_map(
        *(lit(x) for lang, n in counts for x in (lang, oversample_size / n))
    )
    return hashed.filter(col("draw") < cutoffs.cast("map<string, double>")[col("lang")])


def _fit_centroids(
    sampled: DataFrame, idf: np.ndarray, n_clusters: int, sample_size: int
) -> LanguageModel:
    def fit_language(group: pa.Table) -> pa.Table:
        columns = (
            group.sort_by("draw")[:sample_size]
            .select(["dimensions", "weights"])
            .columns
        )
        arrays = ([row.values.to_numpy() for row in column] for column in columns)
        centroids = _spherical_k_means(list(zip(*arrays)), n_clusters)
        return pa.table({"lang": group["lang"][:1], "centroids": [centroids.ravel()]})

    vectors = flat_map_rows(
        repartition_if_small(sampled.select("lang", "draw", "text")),
        lambda lang, draw, text: [(lang, draw, *_tfidf_vector(text, idf))],
        "lang string, draw double, dimensions array<long>, weights array<float>",
    )
    fitted = (
        vectors.dropDuplicates(["lang", "draw"])
        .groupBy("lang")
        .applyInArrow(fit_language, "lang string, centroids array<float>")
        .toArrow()
        .sort_by("lang")
    )
    blocks = [
        row.values.to_numpy().reshape(-1, _DIMENSIONS) for row in fitted["centroids"]
    ]
    labels = [
        lang for lang, block in zip(fitted["lang"].to_pylist(), blocks) for _ in block
    ]
    centroids = np.vstack([np.zeros((0, _DIMENSIONS), np.float32), *blocks])
    return LanguageModel(idf, centroids.T.copy(), tuple(labels))


def _spherical_k_means(vectors: list[tuple], n_clusters: int) -> np.ndarray:
    """Cluster sparse unit vectors and return one unit centroid per row, dropping empty clusters."""
    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((n_clusters, _DIMENSIONS), np.float32)
        for cluster, (indices, weights) in zip(assignments, vectors):
            sums[cluster, indices] += weights
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = [
            np.argmax(centroids[:, indices] @ weights) for indices, weights in vectors
        ]
    return centroids


def _nearest_centroid(df: DataFrame, model: LanguageModel, text: Column) -> Column:
    """Return a struct of the nearest centroid's `lang`, its `cosine` similarity, and `rejected`."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        (model.idf, model.centroids)
    )
    labels, radii = model.labels, model.radii
    result_type = pa.struct(
        {"lang": pa.string(), "cosine": pa.float64(), "rejected": pa.bool_()}
    )

    def classify(text: bytes | None) -> tuple:
        if text is None or not labels:
            return UNDETERMINED, 0.0, True
        idf, centroids = broadcast_model.value
        indices, weights = _tfidf_vector(text, idf)
        cosines = weights @ centroids.take(indices, axis=0)
        lang = labels[cosines.argmax()]
        cosine = min(float(cosines.max()), 1.0)
        return lang, cosine, 1 - cosine > radii.get(lang, 1.0)

    @arrow_udf("lang string, cosine double, rejected boolean")
    def nearest_centroids(texts: pa.Array) -> pa.Array:
        return pa.array([classify(text.as_py()) for text in texts], result_type)

    return nearest_centroids(text)
