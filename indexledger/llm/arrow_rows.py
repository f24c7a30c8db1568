"""Run a per-row Python function on Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 512


def flat_map_rows(
    rows: DataFrame, function: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """The tuples that `function` yields when called with each row's values, in column order.

    Arrays of numbers go in and out as NumPy arrays. Input values are converted one row at a time
    and the output leaves in small batches, so a worker holds little more than one input batch.
    """
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = (
            row
            for batch in batches
            for row in zip(*map(_iter_column_values, batch.columns))
        )
        outputs = (output for row in inputs for output in function(*row))
        while block := list(islice(outputs, _ROWS_PER_BATCH)):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*block), fields)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=fields)

    return rows.mapInArrow(run, struct)


def _iter_column_values(column: pa.Array) -> Iterator:
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return (item.values.to_numpy() if item.is_valid else None for item in column)
    return (item.as_py() for item in column)
