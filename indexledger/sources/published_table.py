"""A date-partitioned Parquet table whose catalog metadata is kept in sync with its files."""

import json
from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from indexledger.operators.calendar import list_sessions
from indexledger.schemas import SchemaError, conform, quoted
from indexledger.session import persisted, session_setting
from indexledger.sources import paths
from indexledger.sources.partition_folders import (
    FULL_VALUE_COLUMN,
    Partition,
    list_partitions,
    list_surrogate_partitions,
    with_surrogate_values,
)
from indexledger.sources.partitioned import (
    NULL_PARTITION,
    PartitionedDataset,
    batched_listing,
)

BY_DATE = ("session_date",)
BY_DATE_AND_COMPANY = ("session_date", "company")

# Within each chain, Spark can read a Parquet column of a narrower type as any wider one.
_TYPE_WIDENINGS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (FloatType(), DoubleType()),
)
_SCHEMA_FILE = "_schema.json"
_PARTITIONS_PER_STATEMENT = 1000
# Subpartitioning produces tiny files, so the cost of opening them dominates. Use small buffers and
# skip checksum sidecar files on mounted file systems, since Parquet pages have their own checksums.
_SMALL_FILE_OPTIONS = {
    "parquet.page.size": str(32 * 1024),
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class PublishedTable:
    """A single-writer external table that is updated by overwriting whole date partitions.

    The first write registers the table with the given partitioning; an existing table or populated
    location keeps its own. Later writes evolve the schema by adding columns and widening numeric
    types. All catalog metadata is also stored with the data, so a new catalog can restore it.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        partition_by: Sequence[str] = BY_DATE,
    ) -> None:
        if spark.catalog.tableExists(name):
            partition_by = _get_partition_columns(spark, name, location)
        elif partition_path := _find_first_nonempty_partition(spark, location):
            children = paths.list_child_names(spark, partition_path)
            subpartition_columns = {
                child.split("=")[0] for child in children if "=" in child
            }
            partition_by = (*BY_DATE, *subpartition_columns)
        if tuple(partition_by[:1]) != BY_DATE or len(partition_by) > 2:
            raise SchemaError(
                f"{name}: partition by session_date and at most one more column"
            )
        self.spark = spark
        self.name = name
        self.location = paths.qualify_path(spark, location)
        self.partition_by = tuple(partition_by)

    def exists(self) -> bool:
        """Return whether the table is registered in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def attach(self) -> bool:
        """Register the table from its stored schema if needed, and return whether it now exists."""
        if self.exists():
            return True
        schema_json = paths.read_text(self.spark, f"{self.location}/{_SCHEMA_FILE}")
        if schema_json:
            self._register(_column_types(StructType.fromJson(json.loads(schema_json))))
        return bool(schema_json)

    def detach(self) -> None:
        """Drop the table from the catalog but keep its files, as ending the session would."""
        self._sql("DROP TABLE IF EXISTS IDENTIFIER(:table)")

    def read(self) -> DataFrame:
        """Read the table by its catalog name."""
        self.attach()
        return self.spark.table(self.name)

    def read_whole(self, columns: Sequence[str]) -> DataFrame:
        """Read `columns` for all dates via the catalog. Faster than `read` with many partitions."""
        df = self.read()
        with batched_listing(self.spark):
            # Run an action to trigger the file listing, which the session caches for later actions.
            df.isEmpty()
        return df.selectExpr(*columns)

    def dates(self) -> list[date]:
        """Return the published dates in ascending order."""
        if not self.attach():
            return []
        date_expr = "CAST(regexp_extract(partition, '^session_date=([0-9-]+)') AS DATE) AS session_date"
        return list_sessions(
            self._sql("SHOW PARTITIONS IDENTIFIER(:table)").selectExpr(date_expr)
        )

    def prepare(self, incoming_schema: StructType) -> StructType:
        """Create or evolve the table to accept `incoming_schema`, and return the table's schema."""
        types = _column_types(incoming_schema)
        if not self.attach():
            self._refuse_other_data(types)
            self._register(types)
            return self._store_schema()
        schema = self.spark.table(self.name).schema
        current = _column_types(schema)
        widened = {
            name: _widen_type(name, old, types.get(name, old))
            for name, old in current.items()
        }
        added = {name: new for name, new in types.items() if name not in current}
        if widened != current:
            self._retype(current, widened | added)
        elif added:
            self._sql(
                f"ALTER TABLE IDENTIFIER(:table) ADD COLUMNS ({_columns_ddl(added)})"
            )
        else:
            return schema
        return self._store_schema()

    def replace_dates(self, df: DataFrame, dates: Sequence[date]) -> None:
        """Overwrite the partitions for `dates` with `df`, which must cover exactly those dates."""
        self._replace(conform(df, self.prepare(df.schema)), dates, whole=False)

    def replace_all(self, df: DataFrame, dates: Sequence[date]) -> None:
        """Overwrite the entire table with `df`, which must cover exactly `dates`."""
        self._replace(conform(df, self.prepare(df.schema)), dates, whole=True)

    def drop_dates(self, dates: Iterable[date]) -> None:
        """Truncate the partitions for `dates` and drop them from the catalog."""
        if dates_to_drop := set(dates):
            self._clear(sorted(dates_to_drop.intersection(self.dates())), whole=False)

    def _replace(self, df: DataFrame, dates: Sequence[date], whole: bool) -> None:
        """Write all dates in one job, overwriting each partition present in `df`.

        Stale partitions that receive no rows are cleared after materializing `df`, before writing.
        """
        by_date = self.partition_by == BY_DATE
        check_stale = (whole or not by_date) and _find_first_nonempty_partition(
            self.spark, self.location
        )
        existing_dates = self.dates() if check_stale else []
        stale_dates = set(existing_dates).difference(dates) if whole else set()
        with nullcontext() if by_date and not stale_dates else persisted(df):
            if by_date:
                clauses = list(map(_partition_spec, dates))
            else:
                df = with_surrogate_values(df, self.partition_by[1])
                partitions = list(list_partitions(df, self.partition_by[1]))
                if not any(partition.stand_in for partition in partitions):
                    df = df.drop(FULL_VALUE_COLUMN)
                clauses = list(map(self._clause, partitions))
                new_keys = {partition[:2] for partition in partitions}
                common_dates = set(existing_dates).intersection(dates)
                stale_dates |= {
                    day for day in common_dates if not self._stored_on(day) <= new_keys
                }
            if stale_dates:
                df.count()
                self._clear(sorted(stale_dates), whole)
            if dates:
                layout = (
                    df.schema,
                    self.partition_by,
                    None if by_date else _SMALL_FILE_OPTIONS,
                )
                PartitionedDataset(
                    self.spark, self.location, *layout
                ).replace_partitions(df)
        self._alter_partitions("ADD IF NOT EXISTS", clauses)
        self.spark.catalog.refreshTable(self.name)

    def _stored_on(self, day: date) -> set[tuple[date, str | None]]:
        """Return the (date, subpartition value) pairs registered in the catalog for `day`."""
        rows = self._sql(
            f"SHOW PARTITIONS IDENTIFIER(:table) {_partition_spec(day)}"
        ).collect()
        values = (unquote(row.partition.rpartition("=")[2]) for row in rows)
        return {(day, None if value == NULL_PARTITION else value) for value in values}

    def _clear(self, dates: Sequence[date], whole: bool) -> None:
        """Truncate each date's partitions, or the entire table in one statement if `whole`."""
        empty_df = conform(self.spark.range(0), self.read().schema)
        statement = "INSERT OVERWRITE IDENTIFIER(:table) %s TABLE {rows}"
        if whole:
            paths.require_replaceable(self.spark, self.location, "session_date=")
            self.spark.sql(statement % "", {"table": self.name}, rows=empty_df)
            self._store_schema()
            return
        for day in dates:
            spec = _partition_spec(day, *map(quoted, self.partition_by[1:]))
            empty_partition_df = empty_df.drop("session_date")
            self.spark.sql(
                statement % spec, {"table": self.name}, rows=empty_partition_df
            )
        if self.partition_by == BY_DATE:
            self._alter_partitions(
                "DROP IF EXISTS", list(map(_partition_spec, dates)), ", "
            )

    def _clause(self, partition: Partition) -> str:
        """Build a subpartition's PARTITION clause, adding LOCATION if it uses a surrogate value."""
        day, value, surrogate = partition
        column = self.partition_by[1]
        clause = _partition_spec(day, f"{quoted(column)} = {_sql_literal(value)}")
        folder = f"{self.location}/session_date={day}/{column}={surrogate}"
        return f"{clause} LOCATION {_sql_literal(folder)}" if surrogate else clause

    def _alter_partitions(
        self, action: str, clauses: Sequence[str], separator: str = " "
    ) -> None:
        with session_setting(
            self.spark, "spark.sql.parser.escapedStringLiterals", "false"
        ):
            for start in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
                batch = separator.join(
                    clauses[start : start + _PARTITIONS_PER_STATEMENT]
                )
                self.spark.sql(
                    f"ALTER TABLE IDENTIFIER({_sql_literal(self.name)}) {action} {batch}"
                )

    def _refuse_other_data(self, types: dict[str, DataType]) -> None:
        if path := _find_first_nonempty_partition(self.spark, self.location):
            if unexpected := set(self.spark.read.parquet(path).columns) - {
                *types,
                FULL_VALUE_COLUMN,
            }:
                raise SchemaError(
                    f"{self.location} holds other data, such as {sorted(unexpected)}"
                )

    def _register(self, types: dict[str, DataType]) -> None:
        """Register the table in the catalog and recover any existing partitions at its location."""
        paths.make_folder(self.spark, self.location)
        self._sql(
            f"CREATE TABLE IDENTIFIER(:table) ({_columns_ddl(types)}) USING parquet "
            "OPTIONS (compression 'snappy', partitionOverwriteMode 'static', "
            "'parquet.page.verify-checksum.enabled' 'true') "
            f"PARTITIONED BY ({', '.join(map(quoted, self.partition_by))}) LOCATION :location",
            location=self.location,
        )
        if not _find_first_nonempty_partition(self.spark, self.location):
            return
        self.spark.catalog.recoverPartitions(self.name)
        for column in self.partition_by[1:]:
            restored = list_surrogate_partitions(self.spark, self.location, column)
            misnamed = [
                Partition(day, surrogate, None) for day, _, surrogate in restored
            ]
            self._alter_partitions(
                "DROP IF EXISTS", list(map(self._clause, misnamed)), ", "
            )
            self._alter_partitions(
                "ADD IF NOT EXISTS", list(map(self._clause, restored))
            )

    def _retype(
        self, old_types: dict[str, DataType], new_types: dict[str, DataType]
    ) -> None:
        """Recreate the table (keeping its data), as the catalog cannot alter Parquet types."""
        self.detach()
        try:
            self._register(new_types)
        except Exception:
            self.detach()
            self._register(old_types)
            raise

    def _store_schema(self) -> StructType:
        schema = self.spark.table(self.name).schema
        paths.write_text(self.spark, f"{self.location}/{_SCHEMA_FILE}", schema.json())
        return schema

    def _sql(self, statement: str, **params: str) -> DataFrame:
        return self.spark.sql(statement, {"table": self.name, **params})


def reopen_table(spark: SparkSession, name: str, location: str) -> PublishedTable:
    """Register the table previously published at `location` in the catalog as `name`.

    The schema, partitioning and partitions are recovered from storage without rewriting any data.
    The call is idempotent. Raises a `FileNotFoundError` if no table was published there.
    """
    table = PublishedTable(spark, name, location)
    if not table.attach():
        raise FileNotFoundError(f"no table is published at {location}")
    return table


def _get_partition_columns(spark: SparkSession, name: str, location: str) -> list[str]:
    """Return a catalog table's partition columns. It must be external and stored at `location`."""
    describe_df = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", {"table": name}
    )
    details = {row.col_name: row.data_type for row in describe_df.collect()}
    if details["Type"] != "EXTERNAL":
        raise SchemaError(f"{name} exists and is not an external table")
    if paths.qualify_path(spark, details["Location"]) != paths.qualify_path(
        spark, location
    ):
        raise SchemaError(
            f"{name} is stored at {details['Location']}, not at {location}"
        )
    return [
        column.name for column in spark.catalog.listColumns(name) if column.isPartition
    ]


def _find_first_nonempty_partition(spark: SparkSession, location: str) -> str | None:
    """Return the path of the oldest non-empty date partition, whether or not it is registered."""
    for day in PartitionedDataset(spark, location, StructType()).dates():
        folder = f"{location}/session_date={day}"
        if paths.list_child_names(spark, folder):
            return folder
    return None


def _partition_spec(day: date, *finer: str) -> str:
    return "PARTITION (" + ", ".join([f"session_date = '{day}'", *finer]) + ")"


def _sql_literal(text: str | None) -> str:
    """Return a SQL literal, escaping quotes, backslashes and `$` (variable substitution)."""
    escapes = {ord(character): f"\\u{ord(character):04x}" for character in "'\\$"}
    return "NULL" if text is None else f"'{text.translate(escapes)}'"


def _column_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}


def _columns_ddl(types: dict[str, DataType]) -> str:
    return ", ".join(
        f"{quoted(name)} {dtype.simpleString()}" for name, dtype in types.items()
    )


def _widen_type(
    column: str, current_type: DataType, incoming_type: DataType
) -> DataType:
    if current_type == incoming_type:
        return current_type
    for chain in _TYPE_WIDENINGS:
        if current_type in chain and incoming_type in chain:
            return max(current_type, incoming_type, key=chain.index)
    raise SchemaError(
        f"{column!r} is published as {current_type.simpleString()} "
        f"and cannot take {incoming_type.simpleString()}"
    )
