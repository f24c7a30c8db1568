"""Readers for a data folder's input tables, each a file or folder named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from indexledger import schemas
from indexledger.sources.checked_files import read_checked

TABLE_SCHEMAS = {
    "snapshot_rows": schemas.UPLOADED_ROWS,
    "rerun_rows": schemas.UPLOADED_ROWS,
    "upload_events": schemas.UPLOAD_EVENTS,
    "index_pages": schemas.PAGES,
    "ticker_cells": schemas.TICKER_CELLS,
    "sector_cells": schemas.SECTOR_CELLS,
}


def table_location(data_dir: str, name: str) -> str:
    """Return the path of the named table under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_location(data_dir, name)
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of all uploaded snapshot files."""
    return read_table(spark, data_dir, "snapshot_rows")


def read_uploads(spark: SparkSession, location: str) -> DataFrame:
    """Read uploaded snapshot files recursively. A schema mismatch raises a `SchemaError`."""
    return read_checked(spark, schemas.UPLOADED_ROWS, location)
