"""Entry points that train and apply each model on a data directory's snapshot history."""

from pyspark.sql import DataFrame, SparkSession

from indexledger.models import anomalies, clusters, exits, forecast, sector_inference
from indexledger.operators.change import change_history
from indexledger.operators.quality import profile_columns
from indexledger.sources.tables import read_history


def predict_index_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ticker's likelihood of exiting its index at the latest monthly rebalance."""
    return exits.predict_exit_scores(read_history(spark, data_dir))


def cluster_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the indexes into up to eight clusters by current sector allocation."""
    return clusters.cluster_indexes(read_history(spark, data_dir))


def infer_ticker_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's reported sector and the sector inferred from its weight changes."""
    return sector_inference.infer_sectors(read_history(spark, data_dir))


def forecast_company_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast company totals for the latest ten dates, with 90% prediction intervals."""
    return forecast.forecast_totals(read_history(spark, data_dir))


def learned_quality_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each date's data quality metrics with their learned baseline and flag anomalies."""
    changes = change_history(read_history(spark, data_dir))
    return anomalies.detect_quality_anomalies(
        profile_columns(changes, ["session_date"])
    )
