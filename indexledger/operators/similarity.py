"""Exact similarity search over sets represented as distinct (`set_id`, `member`) rows."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, lit, monotonically_increasing_id

from indexledger.operators.groups import (
    MAX_GROUP_ROWS,
    join_null_safe,
    join_many_to_many,
    with_running_sums,
    with_group_aggregates,
)
from indexledger.session import materialize


def distinct_sets(members: DataFrame) -> DataFrame:
    """Identify duplicate sets, returning each `set_id` with its `size`, `original` and `copies`.

    `original` is the smallest ID among identical sets and `copies` is their count. Sets are
    compared by size and a 120-bit fingerprint (sums of SHA-256 chunks), so no set has to be
    collected in one task.
    """
    digest = "sha2(string(member), 256)"
    chunks = [
        f"CAST(conv(substr(digest, {start}, 15), 16, 10) AS DECIMAL(19))"
        for start in (1, 16)
    ]
    fingerprints = (
        members.selectExpr("set_id", f"{digest} AS digest")
        .groupBy("set_id")
        .agg(
            expr("count(*) AS size"),
            expr(f"sum({chunks[0]}) AS high"),
            expr(f"sum({chunks[1]}) AS low"),
        )
    )
    grouped = with_group_aggregates(
        fingerprints,
        ["size", "high", "low"],
        expr("min(set_id) AS original"),
        expr("count(*) AS copies"),
    )
    return materialize(grouped.drop("high", "low"), "distinct-sets")


def find_similar_sets(
    members: DataFrame,
    threshold: Fraction,
    max_group_rows: int = MAX_GROUP_ROWS,
    block_members: int = 1000,
) -> DataFrame:
    """Find all pairs of sets whose Jaccard similarity is at least `threshold`.

    Returns `a`, `b`, `size_a`, `size_b` and `shared_count`, one row per pair. Uses the prefix and
    positional filtering of Xiao et al. (WWW 2008): with members sorted by ascending frequency,
    similar sets must have overlapping prefixes. Very common members sort last and so generate few
    candidates, without causing false negatives. Candidates are verified on arrays of up to
    roughly `block_members` member IDs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    frequencies = members.groupBy("member").agg(expr("count(*) AS frequency"))
    member_ids = materialize(
        frequencies.withColumn("number", monotonically_increasing_id()), "numbers"
    )
    sizes = members.groupBy("set_id").agg(expr("count(*) AS size"))
    enriched = join_null_safe(
        join_null_safe(members, member_ids, ["member"]), sizes, ["set_id"]
    )
    ranked = with_running_sums(
        enriched.selectExpr("set_id", "size", "frequency", "number AS member"),
        ["set_id"],
        ["frequency", "member"],
        {"position": lit(1)},
        max_group_rows,
    )
    ranked = materialize(
        ranked.selectExpr("*", "size - position + 1 AS rest"), "ranked-members"
    )

    def meets_threshold(overlap: str, size_a: str, size_b: str) -> str:
        union_size = f"{size_a} + {size_b} - {overlap}"
        return f"{threshold.denominator} * {overlap} >= {threshold.numerator} * ({union_size})"

    # Prefix filter: the overlap is at most this member and all later ones. The best case is a
    # match of equal size for the smaller set, and one with only those members for the larger set.
    smaller_prefixes = ranked.filter(
        meets_threshold("rest", "size", "size")
    ).selectExpr("member", "set_id AS a", "size AS size_a", "rest AS rest_a")
    larger_prefixes = ranked.filter(meets_threshold("rest", "rest", "size")).selectExpr(
        "member", "set_id AS b", "size AS size_b", "rest AS rest_b"
    )
    pair_cols = ["a", "b", "size_a", "size_b"]
    candidates = (
        join_many_to_many(smaller_prefixes, larger_prefixes, ["member"], max_group_rows)
        .filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(meets_threshold("least(rest_a, rest_b)", "size_a", "size_b"))
        .select(pair_cols)
        .distinct()
    )

    def level_expr(size: str) -> str:
        """Return SQL for `level`: both sets are split into 2 ** level blocks by the larger size."""
        return f"int(greatest(ceil(log2({size} / {block_members})), 0))"

    max_match_size = f"(size * {threshold.denominator} DIV {threshold.numerator})"
    levels = f"explode(sequence({level_expr('size')}, {level_expr(max_match_size)})) AS level"
    blocks = materialize(
        ranked.selectExpr("set_id", "member", levels)
        .groupBy(
            "set_id",
            "level",
            expr("pmod(xxhash64(member), shiftleft(1L, level)) AS block"),
        )
        .agg(collect_list("member").alias("members")),
        "member-blocks",
    )
    pairs = candidates.withColumn("level", expr(level_expr("size_b")))
    pairs = join_null_safe(
        pairs, blocks.toDF("a", "level", "block", "of_a"), ["a", "level"]
    )
    pairs = join_null_safe(
        pairs, blocks.toDF("b", "level", "block", "of_b"), ["b", "level", "block"]
    )
    return (
        pairs.groupBy(pair_cols)
        .agg(expr("sum(size(array_intersect(of_a, of_b))) AS shared_count"))
        .filter(meets_threshold("shared_count", "size_a", "size_b"))
    )
