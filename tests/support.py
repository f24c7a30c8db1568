"""Helpers for building small test inputs and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date, datetime, timedelta
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from indexledger import schemas
from indexledger.sources.loose_files import FILE_LABELS, labelled_schema


def write_parquet(path: Path, rows: Sequence[dict], schema: StructType) -> None:
    """Write rows to a single Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_loose_file(
    path: Path, rows: Sequence[dict], without: str | None = None
) -> None:
    """Write uploaded rows with the collector's column labels, optionally omitting one column."""
    labels = {name: label for name, label in FILE_LABELS.items() if name != without}
    labelled_rows = [
        {label: row.get(name) for name, label in labels.items()} for row in rows
    ]
    write_parquet(path, labelled_rows, labelled_schema(labels))


def read_parquet(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from a data directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def uploaded(
    date_text: str | None, ticker: str | None = "ALFA3", **overrides: object
) -> dict:
    """Build an uploaded snapshot row, using defaults for unspecified columns."""
    index_code = overrides.get("index_code", "IDX")
    return {
        "object_key": f"{index_code}/{date_text}.parquet",
        "index_code": index_code,
        "landed_at": datetime(2025, 3, 1, 12),
        "ticker": ticker,
        "company": "ALFA",
        "sector": "Energia",
        "quantity": 1,
        "weight_pct": 1.0,
        "date_text": date_text,
        **overrides,
    }


def march(day: int) -> date:
    """Return a date in March 2025 (day 1 is a Saturday). Days outside 1-31 fall in other months."""
    return date(2025, 3, 1) + timedelta(day - 1)


def holding_row(day: int, ticker: str | None = "ALFA3", **overrides: object) -> dict:
    """Build an uploaded snapshot row dated `march(day)`."""
    return uploaded(f"{march(day):%d-%m-%Y}", ticker, **overrides)


def make_history_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of uploaded snapshot rows."""
    return make_df(spark, rows, schemas.UPLOADED_ROWS)


def list_data_files(directory: Path | str) -> set[str]:
    """Return the relative paths of all Parquet part files under a directory."""
    root = Path(str(directory).removeprefix("file:"))
    return {str(path.relative_to(root)) for path in root.rglob("part-*.parquet")}


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and count the Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def capture_query_plans(spark: SparkSession, action: Callable[[], object]) -> list[str]:
    """Run an action and return the final physical plans of its queries, oldest first."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_latest_executions() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    baseline_id = next((e.executionId() for e in iter_latest_executions()), -1)
    action()
    executions = takewhile(
        lambda e: e.executionId() > baseline_id, iter_latest_executions()
    )
    plans = [e.physicalPlanDescription().split("\n\n")[0] for e in executions]
    return [plan.split("== Initial Plan")[0] for plan in reversed(plans)]


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert rows are equal as multisets, tolerating float rounding and treating NaNs as equal."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the data directory's tables registered as views."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    expected = run_sql(data_dir, query)
    assert actual.columns == expected.column_names
    assert to_arrow_schema(actual.schema).types == expected.schema.types
    assert_rows(actual, (row.values() for row in expected.to_pylist()))


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0:.6g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
