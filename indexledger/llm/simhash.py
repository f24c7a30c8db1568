"""Near-duplicate document detection with SimHash (Charikar, STOC 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, to_json
from xxhash import xxh64_intdigest

from indexledger.llm.anchor_points import find_hamming_pairs
from indexledger.llm.documents import wrap_rows, doc_key, hint_shuffle_hash, text_bytes
from indexledger.operators.components import connected_components
from indexledger.operators.groups import top_n_per_group, with_group_aggregates
from indexledger.session import materialize, repartition_if_small

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16


def fingerprint(text: Column, shingle_size: int = 3) -> Column:
    """Compute the 64-bit SimHash of a UTF-8 text as a signed long.

    A bit is set if it is set in over half of the shingles' XXH64 hashes, duplicates included. The
    text is lowercased (A to Z only) and split on ASCII whitespace, and a shingle is `shingle_size`
    words joined by spaces. A text with fewer words yields one shorter shingle, and a text with no
    words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    return simhash_udf(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and the `component_id` of its group.

    Groups are the connected components formed by linking fingerprints within Hamming distance
    `max_distance`. `component_id` is the group's smallest id, or null if all its ids are null. All
    texts without words have fingerprint 0 and therefore fall in the same group.
    """
    return _with_canonical_keys(docs, shingle_size, max_distance).select(
        "doc_key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping the smallest id and all columns."""
    groups = _with_canonical_keys(docs, shingle_size, max_distance)
    canonical_keys = groups.filter("doc_key = keeper").select("doc_key")
    tiebreaker = to_json(col("row").dropFields("text"))
    deduped = top_n_per_group(
        wrap_rows(docs, doc_key()), ["doc_key"], [tiebreaker], 1, "copy_no"
    )
    return deduped.join(
        hint_shuffle_hash(canonical_keys.distinct()), "doc_key", "left_semi"
    ).select("row.*")


def _with_canonical_keys(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc_key` and `fingerprint`, with its group's canonical key as `keeper`."""
    texts = repartition_if_small(docs.select(doc_key(), "text"))
    hashed = texts.select(
        "doc_key", fingerprint(text_bytes(), shingle_size).alias("fingerprint")
    )
    hashed = materialize(hashed, "fingerprints")

    # Deduplicate by fingerprint so that any number of copies becomes a single graph node.
    min_key = expr("min_by(doc_key, struct(doc_key.doc_id IS NULL, doc_key))")
    distinct = hashed.groupBy(col("fingerprint").alias("node")).agg(
        min_key.alias("doc_key")
    )
    nodes = materialize(distinct, "distinct-fingerprints")
    components = connected_components(
        nodes, find_hamming_pairs(nodes, "node", max_distance)
    )
    canonical_keys = with_group_aggregates(
        materialize(components, "components"), ["component"], min_key.alias("keeper")
    )
    canonical_lookup = canonical_keys.select(col("node").alias("fingerprint"), "keeper")
    return hashed.join(canonical_lookup, "fingerprint")


def _fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    width = min(shingle_size, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )
