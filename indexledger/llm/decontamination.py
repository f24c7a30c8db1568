"""Detect benchmark contamination in a training corpus, tolerating token substitutions.

Exact n-gram matching misses a test question once a name or a number in it changes. Spaced seeds
(Ma, Tromp and Li, Bioinformatics 2002) hash only the positions selected by a mask, so they still
match when other positions differ. Each seed hit is then verified against the surrounding tokens.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    shiftright,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from indexledger.llm.documents import doc_key, text_or_empty, exclude_keys
from indexledger.operators.groups import with_running_sums
from indexledger.session import materialize

WINDOW = 16
MIN_MATCHES = 13
# For any three substitutions in 16 tokens, at least one mask selects seven unchanged tokens.
SEED_MASKS = ("1111111", "110101111", "10100110111", "11010001001011")

_SHORTEST_MASK = min(map(len, SEED_MASKS))
_TOKEN = r"[\p{L}\p{M}\p{N}]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, block_tokens: int = 500_000
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, `item_id` and `matched_tokens` per document.

    `benchmark` must have `item_id` and `text` columns. Tokens are lowercased runs of letters and
    digits. A document overlaps an item if at least 13 of 16 consecutive tokens match in some
    alignment; every such overlap is detected. Items of 7 to 12 tokens must match in full. Shorter
    items, which could match any text by chance, are ignored, as are null items.

    `n_items` is the number of overlapping items, deduplicated by token sequence. `item_id` is the
    item with the most `matched_tokens` in a window, with ties broken by smallest id, and is null
    for an uncontaminated document.

    The benchmark is broadcast in blocks of `block_tokens` tokens plus at most one extra item. Each
    block requires one scan of the corpus, and no text is shuffled.
    """
    contaminated = _find_contaminated_docs(docs, benchmark, block_tokens)
    return (
        docs.select(doc_key())
        .join(contaminated, "doc_key", "left")
        .select(
            "doc_key.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "item_id",
            zeroifnull("matched_tokens").alias("matched_tokens"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, block_tokens: int = 500_000
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, preserving all columns."""
    return exclude_keys(
        docs,
        doc_key(),
        _find_contaminated_docs(docs, benchmark, block_tokens).select("doc_key"),
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, block_tokens: int
) -> DataFrame:
    items = _assign_item_blocks(benchmark, block_tokens)
    blocks = [row.block for row in items.select("block").distinct().collect()] or [0]
    seeds = _extract_seeds(docs.select(doc_key(), _token_hashes().alias("tokens")))
    # Materialize each block's overlaps in turn, so only one broadcast is held at a time.
    overlaps = [
        materialize(
            _find_overlaps(seeds, items.filter(col("block") == block)), "overlaps"
        )
        for block in blocks
    ]
    overlaps_by_doc = (
        reduce(DataFrame.unionByName, overlaps)
        .groupBy("doc_key")
        .agg(
            count("*").alias("n_items"),
            expr(
                "min_by(item_id, struct(-matched, item_id IS NULL, item_id)) AS item_id"
            ),
            F.max("matched").alias("matched_tokens"),
        )
    )
    return materialize(overlaps_by_doc, "contaminated")


def _token_hashes() -> Column:
    words = regexp_extract_all(lower(text_or_empty()), lit(_TOKEN), 0)
    return transform(words, lambda word: xxhash64(word))


def _assign_item_blocks(benchmark: DataFrame, block_tokens: int) -> DataFrame:
    """Deduplicate items by token sequence and assign each a unique `item` number and a `block`."""
    distinct_items = (
        benchmark.groupBy(_token_hashes().alias("tokens"))
        .agg(F.min("item_id").alias("item_id"))
        .filter(size("tokens") >= _SHORTEST_MASK)
    )
    numbered_items = with_running_sums(
        distinct_items, [], ["tokens"], {"item": size("tokens")}
    )
    block = expr(f"(item - size(tokens)) DIV {block_tokens}")
    return materialize(numbered_items.withColumn("block", block), "benchmark-items")


def _extract_seeds(texts: DataFrame) -> DataFrame:
    """Explode `tokens` into one row per `position` and mask, with the `seed` starting there."""
    # With a non-outer explode, the optimizer would add a filter that tokenizes each text again.
    positions = texts.select(
        "*", posexplode_outer("tokens").alias("position", "token_0")
    )
    next_tokens = {
        f"token_{i}": get("tokens", col("position") + i) for i in range(1, WINDOW)
    }
    seeds = []
    for mask_id, mask in enumerate(SEED_MASKS):
        seed_tokens = [col(f"token_{i}") for i, bit in enumerate(mask) if bit == "1"]
        seeds.append(
            when(seed_tokens[-1].isNotNull(), xxhash64(lit(mask_id), *seed_tokens))
        )
    seed = explode(array(*seeds)).alias("seed")
    return positions.withColumns(next_tokens).select(*texts.columns, "position", seed)


def _seed_context(tokens_col: str, position_col: str, lookback: Column) -> Column:
    """Slice the tokens of all windows that can contain a seed, from `lookback` tokens before it."""
    return F.slice(tokens_col, col(position_col) - lookback + 1, lookback + WINDOW)


def _find_overlaps(doc_seeds: DataFrame, items: DataFrame) -> DataFrame:
    """Return the maximum tokens `matched` in any window, per `doc_key` and overlapping item."""
    max_lookback = lit(WINDOW - _SHORTEST_MASK)
    item_seeds = (
        _extract_seeds(items)
        # Deduplicate passages repeated within an item, so each is looked up only once.
        .groupBy(
            "seed",
            "item",
            _seed_context("tokens", "position", least("position", max_lookback)),
        )
        .agg(F.min("position").alias("item_position"))
        .select("seed", "item", "item_position")
    )
    item_tokens = items.selectExpr("item", "item_id", "tokens AS item_tokens")
    lookback = least("position", "item_position", max_lookback)
    hits = (
        doc_seeds.join(broadcast(item_seeds), "seed")
        .join(broadcast(item_tokens), "item")
        .select(
            "doc_key",
            "item",
            "item_id",
            least(lit(MIN_MATCHES), size("item_tokens")).alias("needed"),
            _seed_context("tokens", "position", lookback).alias("in_document"),
            _seed_context("item_tokens", "item_position", lookback).alias("in_item"),
        )
    )
    return (
        hits.groupBy("doc_key", "item", "item_id", "needed")
        .agg(
            F.max(_max_window_matches(col("in_document"), col("in_item"))).alias(
                "matched"
            )
        )
        .filter("matched >= needed")
        .select("doc_key", "item_id", "matched")
    )


def _max_window_matches(left: Column, right: Column) -> Column:
    """Return the maximum number of matching positions in any window of two short arrays.

    Using a higher-order function keeps this out of the generated loop over all tokens, which would
    otherwise grow too large for the JVM to compile.
    """

    def max_window_bit_count(bits: Column) -> Column:
        starts = range(WINDOW - _SHORTEST_MASK + 1)
        windows = (
            shiftright(bits, start).bitwiseAND(2**WINDOW - 1) for start in starts
        )
        return greatest(*map(bit_count, windows))

    match_flags = zip_with(left, right, lambda a, b: when(a == b, 1).otherwise(0))
    return aggregate(
        match_flags, lit(0), lambda acc, bit: 2 * acc + bit, max_window_bit_count
    )
