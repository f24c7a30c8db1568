"""Compare generic operators with brute-force results on skewed and edge-case inputs."""

import random
import statistics
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from indexledger.analytics.networks import index_families, index_overlap, issuer_lineage
from indexledger.analytics.weights import capped_weights, rolling_weight_stats
from indexledger.operators import similarity
from indexledger.operators.aggregate import AGGREGATE_NAMES, aggregate
from indexledger.operators.components import connected_components
from indexledger.operators.correlation import pairwise_correlations
from indexledger.operators.groups import (
    exact_median,
    join_many_to_many,
    with_running_sums,
)
from tests.support import assert_rows, make_df, make_history_df, uploaded

PARAMETRIZE_MAX_GROUP_ROWS = pytest.mark.parametrize("max_group_rows", [10_000, 5])


@PARAMETRIZE_MAX_GROUP_ROWS
def test_running_sums(spark, max_group_rows):
    group_sizes = {"hot": 400, None: 90, "small": 1}
    rows = [(key, n, n % 7) for key, size in group_sizes.items() for n in range(size)]
    result_df = with_running_sums(
        make_df(spark, rows, "key string, n int, value int"),
        ["key"],
        [desc("n")],
        {"rank": lit(1), "total": col("value")},
        max_group_rows,
    )
    expected = []
    for key, size in group_sizes.items():
        order = range(size - 1, -1, -1)
        totals = accumulate(n % 7 for n in order)
        expected += [
            (key, n, n % 7, size - n, total) for n, total in zip(order, totals)
        ]
    assert_rows(result_df, expected)


@PARAMETRIZE_MAX_GROUP_ROWS
def test_exact_median(spark, max_group_rows):
    rng = random.Random(0)
    groups = {
        size: [rng.randint(-size, size) for _ in range(size)] for size in range(1, 60)
    }
    groups |= {None: [2**63 - 1, 2**63 - 3], 0: [4] * 50 + [9] * 50}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(spark, [*rows, (-1, None)], "key int, value long")
    assert_rows(
        exact_median(df, ["key"], "value", "median", max_group_rows),
        [(key, float(statistics.median(values))) for key, values in groups.items()],
    )


def test_many_to_many_join_returns_all_matches_and_distributes_hot_key(spark):
    left = [("hot", n) for n in range(150)] + [
        ("hot", 0),
        ("cold", 1),
        ("alone", 2),
        (None, 3),
    ]
    right = [("hot", n % 50) for n in range(60)] + [("cold", 1), ("cold", 2), (None, 3)]
    input_dfs = make_df(spark, left, "key string, a int"), make_df(
        spark, right, "key string, b int"
    )
    joined_df = join_many_to_many(*input_dfs, ["key"], max_group_rows=100)
    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key and key == right_key
    ]
    assert_rows(joined_df, expected)
    partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < len(expected) / 2


def test_aggregate_resolves_functions_by_name(spark):
    rows = [("a", 1), ("a", 1), ("a", 4), (None, 2**63 - 1), (None, 2**63 - 2)]
    df = make_df(spark, rows, "k string, q long").toDF(
        "Setor - Part. (%)", "Qtde. Teórica"
    )
    agg_specs = [
        ("Qtde. Teórica", name)
        for name in ("median", "exact_sum", "mode", "countDistinct")
    ]
    grouped_df = aggregate(
        df, ["Setor - Part. (%)"], [*agg_specs, ("*", "count", "rows")]
    )
    assert grouped_df.columns[:2] == ["Setor - Part. (%)", "median_Qtde. Teórica"]
    assert_rows(
        grouped_df,
        [
            ("a", 1.0, Decimal(6), 1, 2, 3),
            (None, 2.0**63, Decimal(2**64 - 3), 2**63 - 2, 2, 2),
        ],
    )
    assert_rows(aggregate(df, [], agg_specs), [(4.0, Decimal(2**64 + 3), 1, 4)])
    assert_rows(aggregate(df.limit(0), [], agg_specs), [(None, None, None, 0)])


def test_all_supported_aggregates_return_a_value(spark):
    boolean_aggs = {"bool_and", "bool_or", "count_if", "every", "some"}
    agg_specs = [
        ("flag" if name in boolean_aggs else "id", name)
        for name in sorted(AGGREGATE_NAMES)
    ]
    result = aggregate(
        spark.range(5).selectExpr("id", "id > 1 AS flag"), [], agg_specs
    ).first()
    assert None not in tuple(result)


@pytest.mark.parametrize("name", ["summ", "upper", "collect_list"])
def test_unsupported_aggregate_names_are_rejected(spark, name):
    with pytest.raises(ValueError, match=name):
        aggregate(spark.range(1), [], [("id", name)])


def test_connected_components_of_chains_stars_and_isolated_nodes(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1200), 200)
    groups = [list(range(300)), shuffled_nodes, list(range(2000, 2100)), [3000], [3001]]
    edges = [pair for chain in groups[:2] for pair in zip(chain, chain[1:])]
    edges += [(2099, leaf) for leaf in groups[2]] + [(3000, 3000), (1, 0)]
    nodes_df = make_df(
        spark, [(node,) for group in groups for node in group], "node int"
    )
    components = defaultdict(list)
    for row in connected_components(
        nodes_df, make_df(spark, edges, "a int, b int")
    ).collect():
        components[row.component].append(row.node)
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, groups))


def test_issuer_lineage_distinguishes_tickers_from_identical_company_names(spark):
    edges = [
        ("A", "B"),
        ("B", "A"),
        ("C", "A"),
        ("C", "D"),
        ("E", "D"),
        ("", "B"),
        ("F", None),
    ]
    history = make_history_df(
        spark, [uploaded(None, t, company=name) for t, name in edges]
    )
    assert_rows(
        issuer_lineage(history), [("A", "A", 1, 1), *((t, "B", 3, 2) for t in "BCE")]
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(1, 5), Fraction(4, 5), Fraction(1)]
)
def test_find_similar_sets_returns_all_pairs_meeting_jaccard_threshold(
    spark, threshold
):
    rng = random.Random(0)
    sets = [{0, *rng.sample(range(14), rng.randint(0, 11))} for _ in range(150)]
    sets_by_size = sorted(enumerate(sets), key=lambda entry: len(entry[1]))
    members_df = make_df(
        spark,
        [(n, m) for n, members in sets_by_size for m in members],
        "set_id int, member int",
    )
    expected = [
        (a, b, len(set_a), len(set_b), len(set_a & set_b))
        for (a, set_a), (b, set_b) in combinations(sets_by_size, 2)
        if len(set_a & set_b) >= threshold * len(set_a | set_b)
    ]
    pairs_df = similarity.find_similar_sets(
        members_df, threshold, max_group_rows=7, block_members=3
    )
    assert_rows(pairs_df, expected)


def test_identical_indexes_are_linked_with_each_other_and_their_neighbours(spark):
    members = {"A": "xy", "C": "xy", "D": "xy", "B": "xyz", "E": "yzw", "F": "v"}
    rows = [
        uploaded("03-02-2025", t, index_code=i)
        for i, tickers in members.items()
        for t in tickers
    ]
    history = make_history_df(spark, rows)
    pairs = {row.index_a + row.index_b for row in index_overlap(history).collect()}
    assert pairs == {"AB", "AC", "AD", "BC", "BD", "BE", "CD"}
    assert_rows(
        index_families(history),
        [
            *((i, "A", 5, degree) for i, degree in zip("ABCDE", (3, 4, 3, 3, 1))),
            ("F", "F", 1, 0),
        ],
    )


@pytest.mark.parametrize(("series_count", "scale"), [(4, 1), (4, 10**10), (1500, 1)])
def test_pairwise_correlations(spark, series_count, scale):
    rng = random.Random(0)
    rows = []
    points_by_pair = defaultdict(list)
    for observation_id in range(900):
        names = sorted(map(str, rng.sample(range(series_count), 3)))
        values = {
            name: 5 if name == "0" else scale * rng.randint(-99, 99) for name in names
        }
        rows += [(observation_id, *entry) for entry in values.items()]
        for a, b in combinations(names, 2):
            points_by_pair[a, b].append((values[a], values[b]))
    expected = []
    for pair, points in points_by_pair.items():
        has_variance = np.ptp(points, axis=0).all()
        correlation = (
            float(np.corrcoef(points, rowvar=False)[0, 1]) if has_variance else None
        )
        expected.append((*pair, len(points), correlation))
    observations_df = make_df(spark, rows, "id int, series string, value long")
    for block_size in (1, 400):
        assert_rows(
            pairwise_correlations(observations_df, ["id"], block_size), expected
        )


def test_mean_of_large_integers_is_exact(spark):
    df = make_df(spark, [(2**62,), (3,), (-(2**62),)], "quantity long").coalesce(1)
    assert_rows(aggregate(df, [], [("quantity", "avg")]), [(1.0,)])


def test_capping_redistributes_all_excess_weight(spark):
    weights = [60.0, 20.0, 10.0, 4.0, 3.0, 2.0, 1.0]
    rows = [
        uploaded("03-02-2025", str(w), company=str(w), weight_pct=w) for w in weights
    ]
    capped_df = capped_weights(make_history_df(spark, rows)).select(
        "weight_pct", "capped_weight_pct"
    )
    assert_rows(capped_df, zip(weights, [20.0, 20.0, 20.0, 16.0, 12.0, 8.0, 4.0]))


def test_rolling_stddev_of_constant_weight_is_exactly_zero(spark):
    rows = [uploaded(f"{day:02}-01-2025", weight_pct=0.1) for day in range(1, 31)]
    stats = (
        rolling_weight_stats(make_history_df(spark, rows))
        .orderBy("session_date")
        .collect()
    )
    assert [row.stddev_weight for row in stats] == [None] + [0] * 29
