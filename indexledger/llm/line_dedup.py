"""Remove boilerplate by deduplicating long lines that appear in many documents.

Only line hashes are sorted. The result is a compressed bitmap of the lines to keep in each
document, which can be stored and applied to the texts later.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_repeat,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    dense_rank,
    desc_nulls_last,
    explode,
    first,
    flatten,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from indexledger.llm.documents import (
    WHITE_SPACE,
    wrap_rows,
    doc_key,
    lower_ascii,
    hint_shuffle_hash,
    text_or_empty,
)
from indexledger.operators.groups import top_n_per_group
from indexledger.session import materialize, get_shuffle_partitions

# 128 bits in total, which makes hash collisions negligible for any corpus.
_HASH_COLUMNS = ("high_hash", "low_hash")
# Salting a line into smaller buckets than this is not worth the overhead.
_MIN_ROWS_PER_SALT = 200


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Return `doc_key`, `n_dropped` and `keep_bitmap` for each document with lines to drop.

    Lines are split on `\\n` and compared after trimming whitespace and lowercasing ASCII letters.
    A line of at least `min_chars` code points that occurs under `min_docs` or more distinct ids is
    kept only under the largest id, where all its occurrences are retained. Rows sharing an id count
    as one document. Null ids do not count towards `min_docs`, but still have such lines dropped.

    The bitmap is run-length encoded as the zero-based line numbers at which it switches between
    keeping and dropping: `[2, 5]` drops lines 2 to 4, and `[]` drops nothing.
    """
    lines = materialize(_hashed_lines(docs, min_chars), "line-hashes")
    partition_cols = [*_HASH_COLUMNS, "piece"]
    doc_id_desc = desc_nulls_last("doc_id")
    # Both windows reuse this partitioning and sort order, so neither adds a shuffle.
    sorted_lines = (
        _salt_hot_lines(lines, min_docs)
        .repartitionByRange(*partition_cols)
        .sortWithinPartitions(*partition_cols, doc_id_desc, "line_no")
    )
    window = Window.partitionBy(*partition_cols).orderBy(doc_id_desc)
    doc_rank = when(col("doc_id").isNotNull(), dense_rank().over(window))
    dropped = (
        sorted_lines.withColumns(
            {"first_id": first("doc_id").over(window), "holder_no": doc_rank}
        )
        .withColumn(
            "holders", F.max("holder_no").over(Window.partitionBy(*partition_cols))
        )
        .filter(
            f"holders >= {min_docs} AND NOT doc_id <=> first_id AND line_no IS NOT NULL"
        )
    )
    return (
        dropped.groupBy(struct("doc_id", "text_hash").alias("doc_key"))
        .agg(collect_set("line_no").alias("lines"))
        .select(
            "doc_key",
            size("lines").cast("long").alias("n_dropped"),
            _run_boundaries(col("lines")).alias("keep_bitmap"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row as a `row` struct with `n_lines`, `n_dropped`, `keep_bitmap` and `kept_text`.

    A null or empty text counts as one empty line. If all lines are dropped, `kept_text` is empty.
    """
    materialized = materialize(bitmaps, "keep-bitmaps")
    joined = wrap_rows(docs, doc_key()).join(
        hint_shuffle_hash(materialized), "doc_key", "left"
    )
    text = text_or_empty("row.text")
    bitmap = col("keep_bitmap")
    kept_text = when(bitmap.isNull(), text).otherwise(
        _join_kept_lines(_split_lines(text), bitmap)
    )
    return joined.select(
        "row",
        size(_split_lines(text)).cast("long").alias("n_lines"),
        zeroifnull("n_dropped").alias("n_dropped"),
        coalesce(bitmap, array().cast("array<int>")).alias("keep_bitmap"),
        kept_text.alias("kept_text"),
    )


def drop_duplicate_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Remove cross-document duplicate lines from `text`, preserving all rows and columns of `docs`.

    `n_chars` is updated if present. Rows with no dropped lines, including null texts, are unchanged.
    """
    cleaned = apply_bitmaps(docs, keep_bitmaps(docs, min_chars, min_docs))
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = when(col("n_dropped") > 0, updated_row).otherwise(col("row"))
    return cleaned.select(inline(array(row)))


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    numbered_lines = posexplode(_split_lines(text_or_empty())).alias("line_no", "line")
    stripped = btrim("line", lit(WHITE_SPACE))
    return (
        docs.select(doc_key(), "text")
        .select("doc_key.*", numbered_lines)
        .filter(F.length(stripped) >= min_chars)
        .withColumn("line", lower_ascii(stripped))
        .withColumns({name: xxhash64(lit(name), "line") for name in _HASH_COLUMNS})
        .drop("line")
    )


def _salt_hot_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """Add a salt column, `piece`, to spread the sorting and windowing of hot lines across tasks.

    A hot line's `min_docs` largest ids are replicated to every salt bucket as sentinel rows with a
    null line number, so each bucket makes the same keep/drop decision as the unsalted group would.
    """
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT,
        lines.count() // (2 * get_shuffle_partitions(lines.sparkSession)),
    )
    # At most two lines per task can be this frequent, which bounds the broadcast size.
    hot_keys = materialize(
        lines.groupBy("high_hash")
        .agg(ceil(count("*") / rows_per_salt).alias("pieces"))
        .filter("pieces > 1"),
        "hot-lines",
    )
    salt = zeroifnull(pmod(xxhash64("doc_id", "text_hash", "line_no"), "pieces"))
    salted = lines.join(broadcast(hot_keys), "high_hash", "left").withColumn(
        "piece", salt
    )

    hot_line_docs = lines.join(broadcast(hot_keys), "high_hash").select(
        *_HASH_COLUMNS, "doc_id", "pieces"
    )
    top_docs = top_n_per_group(
        hot_line_docs.distinct(),
        _HASH_COLUMNS,
        [desc_nulls_last("doc_id")],
        min_docs,
        "place",
    )
    all_salts = explode(sequence(lit(0), col("pieces") - 1)).alias("piece")
    sentinel_rows = top_docs.select(*_HASH_COLUMNS, "doc_id", all_salts)
    return salted.drop("pieces").unionByName(sentinel_rows, allowMissingColumns=True)


def _run_boundaries(line_numbers: Column) -> Column:
    """Return the sorted starts and exclusive ends of the runs of consecutive line numbers."""
    shifted = transform(line_numbers, lambda line_no: line_no + 1)
    return sort_array(
        concat(array_except(line_numbers, shifted), array_except(shifted, line_numbers))
    )


def _join_kept_lines(lines: Column, bitmap: Column) -> Column:
    def decode_run(boundary: Column, index: Column) -> Column:
        return array_repeat(
            index % 2 == 0, boundary - zeroifnull(get(bitmap, index - 1))
        )

    keep_mask = flatten(transform(bitmap, decode_run))
    kept_lines = zip_with(
        lines, keep_mask, lambda line, keep: when(keep.isNull() | keep, line)
    )
    return array_join(kept_lines, "\n")
