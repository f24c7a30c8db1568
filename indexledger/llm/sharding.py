"""Split a corpus into shuffled shards, stratified by source.

The rows of each source are shuffled and spaced evenly over [0, 1). Sorting all rows by that
fractional rank interleaves the sources proportionally, so any contiguous range, such as a shard or
a training batch within one, has about the same source mix as the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from indexledger.llm.documents import doc_key
from indexledger.llm.ranks import hash_fraction, with_group_rank
from indexledger.session import materialize


def assign_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, carry: Sequence[Column] = ()
) -> DataFrame:
    """Return each row's `doc_key`, `source`, `shard` and consecutive `slot` within the shard.

    Shards and slots are zero-based. `carry` holds named expressions over `docs` to pass through;
    they are shuffled twice and should be narrow. Shard row counts differ by at most one, so some
    shards stay empty if there are fewer rows than shards. The result depends on the rows and the
    seed, not on partitioning. Null is treated as its own source. Identical texts are shuffled like
    any other rows, and each duplicate row gets its own slot.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_docs = docs.select(doc_key(), "source", *carry)
    shuffled = keyed_docs.withColumn("_fraction", hash_fraction(lit(seed), "doc_key"))
    ranked = with_group_rank(
        materialize(shuffled, "shuffled"), ["source"], "_fraction", ["doc_key"]
    )

    # Give each source its own offset; otherwise all single-row sources would land at the midpoint.
    fraction = (col("rank") + hash_fraction(lit(seed), "source")) / col("group_size")
    spaced = ranked.withColumn("_fraction", fraction).drop("rank", "group_size")
    interleaved = with_group_rank(
        materialize(spaced, "spaced"), [], "_fraction", ["source"]
    )

    shard_start_rank = expr(f"(shard * group_size + {n_shards - 1}) DIV {n_shards}")
    return (
        interleaved.withColumn(
            "shard", expr(f"rank * {n_shards} DIV group_size").cast("int")
        )
        .withColumn("slot", col("rank") - shard_start_rank)
        .drop("_fraction", "rank", "group_size")
    )


def write_shards(docs: DataFrame, location: str, n_shards: int, seed: int = 0) -> None:
    """Write `slot`, `doc_id`, `source` and `text` to a new directory, partitioned by shard.

    The number of tasks writing a shard scales with its size. Sorting a shard's files by name puts
    them in slot order.
    """
    texts = docs.select(doc_key(), "text").dropDuplicates(["doc_key"])
    sharded = assign_shards(docs, n_shards, seed).join(texts, "doc_key")
    (
        sharded.select("shard", "slot", "doc_key.doc_id", "source", "text")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(location)
    )
