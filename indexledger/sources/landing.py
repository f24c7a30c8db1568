"""Write each daily snapshot as a separate dataset at `root/prefix/name`."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    nullif,
    regexp_replace,
    substr,
)
from pyspark.sql.types import StructType

from indexledger.functions.dates import format_session_date
from indexledger.operators.calendar import (
    date_column,
    with_valid_session_date,
    session_dates,
)
from indexledger.schemas import quoted
from indexledger.session import persisted
from indexledger.sources.partitioned import batched_listing, clustered_for_write
from indexledger.sources.paths import qualify_path, source_file


def land_snapshots(
    history: DataFrame,
    root: str,
    prefix: Column | str | None = None,
    name: Column | str | None = None,
) -> list[str]:
    """Write the rows of each valid date unchanged and return their locations relative to `root`.

    `prefix` and `name` are string literals or expressions over `session_date`. Without a prefix,
    datasets are written directly under the root; the default name is `dd-MM-yyyy.parquet`.
    Existing datasets are overwritten, and dates that map to the same location share a dataset.
    """
    if name is None:
        name = concat(format_session_date(col("session_date")), lit(".parquet"))
    folder = nullif(btrim(lit(prefix).cast("string"), lit("/")), lit(""))
    location_expr = concat_ws("/", folder, coalesce(lit(name), lit(""))).alias(
        "_location"
    )
    join_key = date_column(history)
    with persisted(
        session_dates(history).select(join_key, location_expr)
    ) as locations_df:
        locations = sorted({row["_location"] for row in locations_df.collect()})
        if unsafe_paths := [
            path for path in locations if {"", ".", ".."} & set(path.split("/"))
        ]:
            raise ValueError(f"not a location below the root: {unsafe_paths[0]!r}")
        if locations:
            joined_df = history.join(broadcast(locations_df), join_key)
            columns = map(quoted, [*history.columns, "_location"])
            _write_locations(joined_df.selectExpr(*columns), root, locations)
    return locations


def describe_landed(
    spark: SparkSession, root: str, locations: Sequence[str], schema: StructType
) -> DataFrame:
    """Return the landed row count, index count and total quantity per location and date."""
    root = qualify_path(spark, root)
    with batched_listing(spark):
        df = spark.read.schema(schema).parquet(
            *(f"{root}/{location}" for location in locations)
        )
    # Pre-aggregate by file to avoid parsing the path for every row.
    file_stats_df = df.groupBy(
        "_metadata.file_path", date_column(df), "index_code"
    ).agg(expr("count(*) AS row_count"), expr("sum(quantity) AS quantity"))
    relative_path = substr(source_file("file_path"), lit(len(root) + 2))
    return (
        with_valid_session_date(file_stats_df)
        .groupBy(
            regexp_replace(relative_path, "/[^/]*$", "").alias("location"),
            "session_date",
        )
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("count(DISTINCT index_code) AS index_count"),
            expr("sum(quantity) AS total_quantity"),
        )
    )


def _write_locations(df: DataFrame, root: str, locations: Sequence[str]) -> None:
    """Write all datasets in a single job, as the partitions of a short-lived external table.

    Custom partition locations bypass Spark's `column=value` folder naming.
    """
    spark = df.sparkSession
    root = qualify_path(spark, root)
    table = f"landing_{uuid.uuid4().hex}"
    data_schema = df.drop("_location").schema
    spark.sql(
        f"CREATE TABLE {table} ({data_schema.toDDL()}, _location STRING) USING parquet "
        "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (_location) LOCATION :root",
        {"root": root},
    )
    try:
        clauses, sql_params = [], {}
        for i, location in enumerate(locations):
            clauses.append(f"PARTITION (_location = :place_{i}) LOCATION :path_{i}")
            sql_params |= {f"place_{i}": location, f"path_{i}": f"{root}/{location}"}
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(clauses)}", sql_params)
        with clustered_for_write(df, ["_location"]) as clustered_df:
            clustered_df.write.insertInto(table, overwrite=True)
    finally:
        spark.sql(f"DROP TABLE {table}")
