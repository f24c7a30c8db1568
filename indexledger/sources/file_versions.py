"""Identify file versions by path, size and modification time to detect overwrites."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from indexledger import schemas
from indexledger.sources.paths import escape_glob, source_file

FILE_VERSION_SCHEMA = schemas.build_schema(
    file=schemas.TEXT, file_size=schemas.LONG, modified_at=schemas.LONG
)


def file_version_columns() -> list[Column]:
    """Return the source file's `FILE_VERSION_SCHEMA` columns, with time in epoch milliseconds."""
    modified_ms = unix_millis("_metadata.file_modification_time")
    columns = source_file(), col("_metadata.file_size"), modified_ms
    return [
        column.alias(name) for column, name in zip(columns, FILE_VERSION_SCHEMA.names)
    ]


def list_versions(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the current version of every file under `root` without opening any."""
    return spark.read.load(root, "binaryFile", recursiveFileLookup=True).select(
        file_version_columns()
    )


def file_patterns(files_df: DataFrame) -> list[str]:
    """Collect the distinct file paths as escaped glob patterns.

    Collecting is safe because Spark already holds the full file listing on the driver.
    """
    return [
        escape_glob(file) for (file,) in files_df.select("file").distinct().collect()
    ]
