"""Graph analysis of indexes that share members and tickers that share an issuer."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from indexledger.operators.calendar import latest_snapshots
from indexledger.operators.change import change_history, session_totals
from indexledger.operators.components import connected_components
from indexledger.operators.groups import (
    join_null_safe,
    join_many_to_many,
    with_group_aggregates,
)
from indexledger.operators.holdings import HAS_TICKER
from indexledger.operators.similarity import distinct_sets, find_similar_sets
from indexledger.session import materialize

MIN_JACCARD = Fraction(1, 2)


def _similar_compositions(
    history: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the indexes grouped by identical current members, and the pairs of similar groups.

    Comparing one representative per group keeps the search cheap when many indexes are identical.
    """
    latest_rows = latest_snapshots(history.filter(HAS_TICKER))
    members = materialize(
        latest_rows.selectExpr("index_code AS set_id", "ticker AS member").distinct(),
        "members",
    )
    indexes = distinct_sets(members)
    representative_members = join_null_safe(
        members, indexes.filter("set_id = original"), ["set_id"], "left_semi"
    )
    return indexes, find_similar_sets(representative_members, threshold)


def index_overlap(history: DataFrame, threshold: Fraction = MIN_JACCARD) -> DataFrame:
    """Find index pairs whose current members have a Jaccard similarity of at least `threshold`."""
    indexes, similar_pairs = _similar_compositions(history, threshold)
    identical_pairs = indexes.filter("set_id = original AND copies > 1").selectExpr(
        "set_id AS a",
        "set_id AS b",
        "size AS size_a",
        "size AS size_b",
        "size AS shared_count",
    )
    group_pairs = similar_pairs.unionByName(identical_pairs)
    left_expanded = group_pairs.join(
        indexes.selectExpr("original AS a", "set_id AS one"), "a"
    )
    return (
        join_many_to_many(
            left_expanded, indexes.selectExpr("original AS b", "set_id AS other"), ["b"]
        )
        .filter("a <> b OR one < other")
        .selectExpr(
            "least(one, other) AS index_a",
            "greatest(one, other) AS index_b",
            "if(one < other, size_a, size_b) AS size_a",
            "if(one < other, size_b, size_a) AS size_b",
            "shared_count",
            "shared_count / (size_a + size_b - shared_count) AS jaccard",
        )
    )


def index_families(history: DataFrame, threshold: Fraction = MIN_JACCARD) -> DataFrame:
    """Group indexes into families, the connected components of the overlap graph."""
    indexes, similar_pairs = _similar_compositions(history, threshold)
    edges = materialize(similar_pairs.select("a", "b"), "index-links")
    neighbour_counts = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, set_id)")
        .join(indexes, "set_id")
        .groupBy("node")
        .agg(expr("sum(copies) AS similar_count"))
    )
    families = with_group_aggregates(
        connected_components(indexes.withColumnRenamed("original", "node"), edges),
        ["component"],
        expr("min(set_id) AS family_id"),
        expr("count(*) AS family_size"),
    )
    return join_null_safe(families, neighbour_counts, ["node"], "left").selectExpr(
        "set_id AS index_code",
        "family_id",
        "family_size",
        "copies - 1 + coalesce(similar_count, 0) AS link_count",
    )


def issuer_lineage(history: DataFrame) -> DataFrame:
    """Group tickers into issuers by transitively linking any that ever shared a company name."""
    return _resolve_issuers(_ticker_names(history))


def _ticker_names(history: DataFrame) -> DataFrame:
    return (
        history.filter("ticker <> '' AND company <> ''")
        .select("ticker", "company")
        .distinct()
    )


def _resolve_issuers(ticker_names: DataFrame) -> DataFrame:
    # Link each ticker to the minimum ticker for its company name to avoid generating all pairs.
    edges = materialize(
        with_group_aggregates(
            ticker_names, ["company"], expr("min(ticker) AS b")
        ).selectExpr("ticker AS a", "b"),
        "ticker-links",
    )
    # Each name has exactly one self-loop, at its minimum ticker, so it is counted once.
    nodes = edges.groupBy(col("a").alias("node")).agg(expr("count_if(a = b) AS names"))
    return with_group_aggregates(
        connected_components(nodes, edges),
        ["component"],
        expr("min(node) AS issuer_id"),
        expr("count(*) AS ticker_count"),
        expr("sum(names) AS name_count"),
    ).selectExpr("node AS ticker", "issuer_id", "ticker_count", "name_count")


def issuer_changes(history: DataFrame) -> DataFrame:
    """Compute daily totals and changes per issuer, keeping baselines across name or sector changes.

    Rows are matched to an issuer by ticker, falling back to company name. Unmatched rows are
    aggregated under a null `issuer_id`.
    """
    ticker_names = materialize(_ticker_names(history), "ticker-names")
    issuer_by_ticker = materialize(
        _resolve_issuers(ticker_names).select("ticker", "issuer_id"), "issuers"
    )
    issuer_by_name = ticker_names.join(issuer_by_ticker, "ticker").selectExpr(
        "company", "issuer_id AS of_name"
    )
    totals = session_totals(history, ["ticker", "company"])
    joined_totals = join_null_safe(totals, issuer_by_ticker, ["ticker"], "left")
    issuer_quantities = join_null_safe(
        joined_totals, issuer_by_name.distinct(), ["company"], "left"
    ).selectExpr(
        "session_date",
        "coalesce(issuer_id, of_name) AS issuer_id",
        "total_quantity AS quantity",
    )
    return change_history(
        materialize(issuer_quantities, "issuer-totals"), ["issuer_id"]
    )
