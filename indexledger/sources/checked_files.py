"""Read Parquet files with per-file schema validation.

With an explicit schema, Spark reads missing columns as null, so unrelated files could be mistaken
for an empty history. Using sentinel values as column defaults makes missing columns detectable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.types import StructField, StructType

from indexledger import schemas
from indexledger.sources.paths import escape_glob, source_file

# Missing-column sentinels that never occur in real data. The first applies to all unlisted types.
_MISSING_SENTINEL = -(2**52) + 1
_MISSING_SENTINEL_BY_TYPE = {
    schemas.INT: -2_123_456_789,
    schemas.DATE: "-4711",
    schemas.TIME: "-4711",
}


def read_checked(
    spark: SparkSession, schema: StructType, *paths: str, recursive: bool = True
) -> DataFrame:
    """Read Parquet files, failing fast with a `SchemaError` if any file is missing a column.

    The sentinel filter lets Spark skip valid files using Parquet statistics, so only files that
    match it have their schema inspected.
    """

    def scan(read_schema: StructType) -> DataFrame:
        return spark.read.schema(read_schema).parquet(
            *paths, recursiveFileLookup=recursive
        )

    flagged_df = (
        scan(with_sentinel_defaults(schema))
        .filter(_has_sentinel(schema))
        .select(source_file())
    )
    for (file,) in flagged_df.distinct().toLocalIterator():
        schemas.check_schema(spark.read.parquet(escape_glob(file)).schema, schema, file)
    return scan(schema)


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return the schema with a sentinel as each column's default value."""
    sentinel_schema = StructType()
    for field in schema:
        metadata = dict.fromkeys(
            ("EXISTS_DEFAULT", "CURRENT_DEFAULT"), _sentinel_sql(field)
        )
        sentinel_schema.add(field.name, field.dataType, metadata=metadata)
    return sentinel_schema


def fail_on_sentinels(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a lazy check that fails on the first row of a file with a missing column.

    `df` must be read with a schema from `with_sentinel_defaults`.
    """
    message = concat(source_file(), lit(f" lacks one of the columns {schema.names}"))
    valid_df = df.filter(
        when(_has_sentinel(schema), raise_error(message)).otherwise(True)
    )
    return valid_df.select(
        *(col(schemas.quoted(n)).alias(n, metadata={}) for n in schema.names)
    )


def _sentinel_sql(field: StructField) -> str:
    value = _MISSING_SENTINEL_BY_TYPE.get(field.dataType, _MISSING_SENTINEL)
    return f"CAST('{value}' AS {field.dataType.simpleString()})"


def _has_sentinel(schema: StructType) -> Column:
    return expr(
        " OR ".join(f"{schemas.quoted(f.name)} = {_sentinel_sql(f)}" for f in schema)
    )
