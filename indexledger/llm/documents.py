"""Shared helpers for corpus operators: document keys, text normalization and filtering."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def doc_key() -> Column:
    """Build the `doc_key` column, a struct of the document's id and a hash of its text.

    The key is never null, and joins on it treat null ids as equal.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("doc_key")


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating nulls as empty."""
    return text_or_empty(column).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def wrap_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Nest each row in a `row` struct alongside its key to avoid column name collisions."""
    return docs.select(key, struct("*").alias("row"))


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for narrow per-document results that are joined to the texts.

    The results grow with the corpus, so they are never broadcast. A hash join avoids sorting texts.
    """
    return df.hint("shuffle_hash")


def exclude_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` on `key` against `excluded_keys`, which must have only the key column."""
    filtered = wrap_rows(docs, key).join(
        hint_shuffle_hash(excluded_keys), excluded_keys.columns, "left_anti"
    )
    return filtered.select("row.*")
