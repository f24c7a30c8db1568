"""Entry points that run each report on the snapshot history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from indexledger.analytics import (
    companies,
    membership,
    networks,
    sectors,
    sketches,
    weights,
)
from indexledger.operators.change import change_history
from indexledger.sources.tables import read_history


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest increases and decreases in company quantity per date."""
    return companies.top_movers(change_history(read_history(spark, data_dir)))


def like_for_like_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's daily change, adjusted for duplicate pages and missing snapshots."""
    return companies.like_for_like_changes(read_history(spark, data_dir))


def monthly_company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each company's daily totals by month."""
    return companies.monthly_summary(read_history(spark, data_dir))


def company_total_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily company totals that are outliers relative to their rolling median."""
    return companies.total_outliers(read_history(spark, data_dir))


def daily_filled_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each company's total for up to seven calendar days."""
    return companies.forward_filled_totals(read_history(spark, data_dir))


def share_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each company's daily total by share type."""
    return companies.share_class_mix(read_history(spark, data_dir))


def membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickers that joined, left or returned to each index."""
    return membership.membership_changes(read_history(spark, data_dir))


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous membership periods of each ticker in each index."""
    return membership.membership_spells(read_history(spark, data_dir))


def index_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index's turnover between consecutive snapshots."""
    return membership.turnover(read_history(spark, data_dir))


def split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect quantity jumps that are likely share splits rather than real changes."""
    return membership.split_candidates(read_history(spark, data_dir))


def current_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's latest composition, ranked by weight."""
    return weights.current_compositions(read_history(spark, data_dir))


def index_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute company concentration metrics per index and date."""
    return weights.concentration(read_history(spark, data_dir))


def capped_company_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index's current company weights, capped at 20 percent."""
    return weights.capped_weights(read_history(spark, data_dir))


def rolling_weight_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holding's moving average, range and volatility of weight over 20 snapshots."""
    return weights.rolling_weight_stats(read_history(spark, data_dir))


def implied_relative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's monthly performance and maximum drawdown relative to its index."""
    return weights.implied_returns(read_history(spark, data_dir))


def sector_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each sector's quantity change by entering, leaving and continuing companies."""
    return sectors.change_bridge(read_history(spark, data_dir))


def sector_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which tickers changed sector."""
    return sectors.migrations(read_history(spark, data_dir))


def sector_tilts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each index's monthly sector weights with the mean across all indexes."""
    return sectors.tilts(read_history(spark, data_dir))


def sector_weight_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of sector weight changes."""
    return sectors.weight_correlations(read_history(spark, data_dir))


def index_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find index pairs whose current members have a Jaccard similarity of at least 0.5."""
    return networks.index_overlap(read_history(spark, data_dir))


def index_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group indexes into families connected by high membership overlap."""
    return networks.index_families(read_history(spark, data_dir))


def issuer_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve tickers to issuers across renames, ticker changes and mergers."""
    return networks.issuer_lineage(read_history(spark, data_dir))


def refine_by_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals and changes per issuer, across renames and sector changes."""
    return networks.issuer_changes(read_history(spark, data_dir))


def approx_distinct_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker, company and holding counts per sector and month."""
    return sketches.distinct_constituents(read_history(spark, data_dir))


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantity quantiles per date."""
    return sketches.quantity_quantiles(read_history(spark, data_dir))


def approx_most_held_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that appear in at least 0.1% of rows, using approximate counts."""
    return sketches.most_held_companies(read_history(spark, data_dir))
