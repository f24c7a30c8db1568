"""Spark session setup, caching helpers and shared scratch storage."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Defaults, applied only when the cluster configuration does not set them.
_PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the project's defaults. Jobs also run on any other session."""
    builder = (
        SparkSession.builder.appName("indexledger")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    cluster_conf = spark.sparkContext.getConf()
    for key, value in _PREFERRED_SETTINGS.items():
        if not cluster_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any AQE adjustment."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a fresh folder below `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="indexledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/indexledger/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it also
    gives the optimizer accurate size statistics, so later joins broadcast only small inputs.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, prefix)
    # These shuffle files are never reused, so clean them up without waiting for garbage collection.
    with session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist on exit. An already cached DataFrame is left as is."""
    if rows.is_cached:
        yield rows
        return
    # Let AQE coalesce small partitions and split skewed ones in the last stage before the cache.
    aqe_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    # Compression costs more time than these short-lived caches save.
    compression_key = "spark.sql.inMemoryColumnarStorage.compressed"
    spark = rows.sparkSession
    with session_setting(spark, aqe_key, "true"), session_setting(
        spark, compression_key, "false"
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` so joins in the block have size statistics for choosing a broadcast."""
    with persisted(rows):
        rows.count()
        yield rows


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a scan that would use at most half the cores, ahead of costly per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if 0 < 2 * rows.rdd.getNumPartitions() <= cores
        else rows
    )
