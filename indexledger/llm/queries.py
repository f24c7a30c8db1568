"""Queries that run the corpus operators on a data directory and report per-document results.

The directory holds `documents`, `benchmark` and `pages`, each as `<name>.parquet`. Where an
operator returns texts, token ids or files, the report contains their digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, sha1, sha2, size

from indexledger.llm.decontamination import find_contamination
from indexledger.llm.documents import text_bytes
from indexledger.llm.language_id import identify_languages, train_language_model
from indexledger.llm.line_dedup import apply_bitmaps, keep_bitmaps
from indexledger.llm.lm_scoring import score_documents
from indexledger.llm.packing import pack_pieces
from indexledger.llm.quality_rules import evaluate_quality
from indexledger.llm.sharding import assign_shards
from indexledger.llm.simhash import near_duplicate_groups
from indexledger.llm.substring_dedup import remove_repeats
from indexledger.llm.tokenization import token_pieces
from indexledger.llm.warc import read_archives, resolve_revisits, write_archives
from indexledger.session import materialize, new_scratch_path
from indexledger.sources.tables import table_location

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
SHARDS = 8


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one table from a data directory."""
    return spark.read.parquet(table_location(data_dir, name))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text counts and whether it passes its language and source's rules."""
    return evaluate_quality(read_corpus_table(spark, data_dir))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains an exact or near match of a benchmark passage."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate spans of 400+ bytes removed per document, and a digest of the rest."""
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's boilerplate line count, keep bitmap and remaining text digest."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return apply_bitmaps(docs, keep_bitmaps(docs)).select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
        "keep_bitmap",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in training sequences of 2,048 tokens."""
    return packing_manifest(read_corpus_table(spark, data_dir))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset of every piece, with a checksum of its token ids.

    `tokenizer_dir` defaults to the environment variable `TOKENIZER_DIR`.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = token_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    with_checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(with_checksums, SEQUENCE_TOKENS).select(
        "doc_key.doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    )


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's position in eight shards of equal row count, stratified by source.

    `law` names the balancing strategy. Assignment is by row count rather than by id, so adding a
    shard redistributes all rows and `grown_shard` is always null.
    """
    digests = [
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    ]
    return assign_shards(
        read_corpus_table(spark, data_dir), SHARDS, carry=digests
    ).select(
        "doc_key.doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` third."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, folds=3)
    predicted = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under models trained without the `held_out` seventh."""
    scored = score_documents(
        read_corpus_table(spark, data_dir), training=~_in_fold(2, folds=7)
    )
    renamed = scored.withColumnRenamed("training", "held_out")
    return renamed.withColumn("held_out", ~col("held_out"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files in scratch space, read them back and report on each record."""
    location = new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), location)
    digests = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = read_archives(spark, location).withColumns(digests)
    index = records.select(
        "record_id", "record_type", "page_id", "refers_to", "problem", *digests
    )
    return resolve_revisits(materialize(index, "archive-index"), list(digests)).select(
        "page_id",
        *digests,
        "record_type",
        col("original_page_id").alias("refers_to"),
        "problem"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _in_fold(fold: int, folds: int) -> Column:
    """Check if the CRC-32 of `doc_id` modulo `folds` equals `fold`. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
