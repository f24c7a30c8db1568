"""Folder names for partition values of any length.

A value that is too long for a folder name is replaced with a hash-based surrogate. The original is
stored in an extra column of the partition's files, so it can be restored from the files alone.
"""

from collections.abc import Iterator
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    nullif,
    octet_length,
    regexp_count,
    sha2,
    when,
)

from indexledger.sources.paths import escape_glob, glob_exists

FULL_VALUE_COLUMN = "full_partition_value"

_SURROGATE_PREFIX = "~sha256-"
# The name length limit of common file systems, and the characters that Spark percent-encodes as
# three bytes in partition folder names.
_MAX_FOLDER_NAME_LENGTH = 255
_ESCAPED_CHARS_PATTERN = r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]"""


class Partition(NamedTuple):
    """A partition's date, second partition column value and optional surrogate for that value."""

    day: date
    value: str | None
    stand_in: str | None


def with_surrogate_values(df: DataFrame, column: str) -> DataFrame:
    """Hash values that are too long for a folder name or start with the surrogate prefix.

    The original values are preserved in `FULL_VALUE_COLUMN`.
    """
    value = col(column).cast("string")
    escape_count = regexp_count(value, lit(_ESCAPED_CHARS_PATTERN))
    name_bytes = len(f"{column}=") + octet_length(value) + 2 * escape_count
    needs_surrogate = (name_bytes > _MAX_FOLDER_NAME_LENGTH) | value.startswith(
        _SURROGATE_PREFIX
    )
    surrogate = concat(lit(_SURROGATE_PREFIX), sha2(value, 256))
    folder_value = when(needs_surrogate, surrogate).otherwise(nullif(value, lit("")))
    return df.withColumns(
        {column: folder_value, FULL_VALUE_COLUMN: when(needs_surrogate, value)}
    )


def list_partitions(df: DataFrame, column: str) -> Iterator[Partition]:
    """Yield the distinct partitions in `with_surrogate_values` output for catalog registration."""
    partitions_df = df.select("session_date", column, FULL_VALUE_COLUMN).distinct()
    for day, folder_value, full_value in partitions_df.collect():
        yield (
            Partition(day, full_value, folder_value)
            if full_value
            else Partition(day, folder_value, None)
        )


def list_surrogate_partitions(
    spark: SparkSession, root: str, column: str
) -> list[Partition]:
    """List the partitions under `root` with surrogate folder names, reading only those folders."""
    pattern = f"{escape_glob(root)}/session_date=*/{column}={_SURROGATE_PREFIX}*"
    if not glob_exists(spark, pattern):
        return []
    reader = spark.read.schema(
        f"session_date date, {column} string, {FULL_VALUE_COLUMN} string"
    )
    return list(
        list_partitions(reader.option("basePath", root).parquet(pattern), column)
    )
