"""Cluster indexes by sector allocation."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    expr,
    from_json,
    lit,
    sort_array,
)

from indexledger.operators.calendar import latest_snapshots
from indexledger.operators.groups import (
    join_null_safe,
    with_running_sums,
    with_group_aggregates,
)
from indexledger.operators.holdings import (
    HAS_POSITIVE_WEIGHT,
    SNAPSHOT_KEY,
    aggregate_weights,
)
from indexledger.schemas import build_schema
from indexledger.session import materialize

_STARTS = 4
_MAX_STARTS = 40


def sector_mixes(history: DataFrame) -> DataFrame:
    """Compute each sector's `share` of each index's latest snapshot.

    Shares are rounded so that identical mixes compare equal regardless of summation order.
    """
    latest = latest_snapshots(
        history.filter(f"{HAS_POSITIVE_WEIGHT} AND sector IS NOT NULL")
    )
    total = expr("sum(weight) AS total")
    return with_group_aggregates(
        aggregate_weights(latest, "sector"), SNAPSHOT_KEY, total
    ).selectExpr(*SNAPSHOT_KEY, "sector", "round(weight / total, 11) AS share")


def cluster_indexes(history: DataFrame, clusters: int = 8, seed: int = 0) -> DataFrame:
    """Run k-means on index sector mixes, using fewer clusters only if too few mixes are distinct."""
    mixes = materialize(sector_mixes(history), "sector-mixes")
    vectors = materialize(_mix_vectors(mixes), "mix-vectors")
    assignments = mixes.join(_assign_clusters(vectors, clusters, seed), "index_code")
    return _distances_to_centroid(materialize(assignments, "clusters"))


def _mix_vectors(mixes: DataFrame) -> DataFrame:
    """Build a sparse `mix` for each index, with one `dimension` per sector."""
    sectors = with_running_sums(
        mixes.select("sector").distinct(), [], ["sector"], {"number": lit(1)}
    )
    entry_sql = "named_struct('dimension', int(number - 1), 'share', share)"
    return (
        join_null_safe(mixes.filter("share > 0"), sectors, ["sector"])
        .groupBy("index_code")
        .agg(expr(f"sort_array(collect_list({entry_sql})) AS mix"))
    )


def _with_features(vectors: DataFrame) -> DataFrame:
    """Add each mix as a sparse `features` vector. Parsing JSON is the only way to avoid a UDF."""
    size = vectors.agg(expr("max(element_at(mix, -1).dimension) + 1")).first()[0]
    sparse_sql = f"struct(0 AS type, {size} AS size, mix.dimension AS indices, mix.share AS `values`)"
    vector_json = expr(f"to_json(named_struct('features', {sparse_sql}))")
    parsed = from_json(vector_json, build_schema(features=VectorUDT()))
    return vectors.withColumn("features", parsed["features"])


def _assign_clusters(vectors: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Assign each index a `cluster_id`. No cluster is empty, and identical mixes share a cluster."""
    distinct_mixes = vectors.select("mix").distinct().limit(clusters + 1)
    if distinct_mixes.count() <= clusters:
        sorted_mixes = distinct_mixes.agg(sort_array(collect_list("mix"))).scalar()
        position = array_position(sorted_mixes, col("mix"))
        return vectors.select(
            "index_code", (position - 1).cast("int").alias("cluster_id")
        )

    points = materialize(_with_features(vectors).drop("mix"), "mix-points")
    return (
        _fit_best_model(points, clusters, seed)
        .transform(points)
        .select("index_code", "cluster_id")
    )


def _fit_best_model(points: DataFrame, clusters: int, seed: int) -> KMeansModel:
    """Fit several seeds in parallel and return the lowest-cost model with no empty clusters."""

    @inheritable_thread_target(points.sparkSession)
    def fit(run_seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=clusters, seed=run_seed, maxIter=200, tol=1e-6, predictionCol="cluster_id"
        )
        return kmeans.fit(points)

    with ThreadPoolExecutor(_STARTS) as pool:
        for first_seed in range(seed, seed + _MAX_STARTS, _STARTS):
            models = pool.map(fit, range(first_seed, first_seed + _STARTS))
            for model in sorted(models, key=lambda model: model.summary.trainingCost):
                if all(model.summary.clusterSizes):
                    return model
    raise RuntimeError(
        f"found no {clusters} non-empty clusters from {_MAX_STARTS} starts"
    )


def _distances_to_centroid(assignments: DataFrame) -> DataFrame:
    """Compute each index's Euclidean distance to its cluster centroid.

    Sectors missing from an index are accounted for through the centroid's squared norm.
    """
    sizes = assignments.groupBy("cluster_id").agg(
        expr("count(DISTINCT index_code) AS cluster_size")
    )
    centroids = (
        assignments.join(broadcast(sizes), "cluster_id")
        .groupBy("cluster_id", "cluster_size", "sector")
        .agg(expr("sum(share) / cluster_size AS mean"))
    )
    centroids = with_group_aggregates(
        centroids, ["cluster_id"], expr("sum(mean * mean) AS square")
    )
    missing_sector_term = "greatest(max(square) - sum(mean * mean), 0)"
    return (
        join_null_safe(assignments, centroids, ["cluster_id", "sector"])
        .groupBy(*SNAPSHOT_KEY, "cluster_id", "cluster_size")
        .agg(
            expr(
                f"sqrt(sum(pow(share - mean, 2)) + round({missing_sector_term}, 15)) AS distance"
            )
        )
    )
