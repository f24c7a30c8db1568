"""Read stored HTML pages and parse their tables into labelled rows."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import date

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    nullif,
    raise_error,
    sequence,
    size,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType

from indexledger import schemas
from indexledger.operators.calendar import stamp_session
from indexledger.operators.views import FOOTER_ROWS
from indexledger.session import session_setting, repartition_if_small
from indexledger.sources import html_grid
from indexledger.sources.checked_files import read_checked
from indexledger.sources.paths import source_file

# Serialize the HTML parser by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(html_grid)

# Maps column names to the source's header labels for each view.
VIEW_LABELS = {
    "ticker": {
        "ticker": "Código",
        "company": "Ação",
        "share_class": "Tipo",
        "quantity_text": "Qtde. Teórica",
        "weight_text": "Part. (%)",
    },
    "sector": {
        "ticker": "Código",
        "sector": "Setor",
        "weight_text": "Part. (%)",
        "cum_weight_text": "Part. (%)Acum.",
    },
}
# Expand wide column runs in chunks of this size to avoid building one huge array.
_COLUMNS_PER_CHUNK = 10_000
# Spark's default is 64 MB, and a worker receives the next batch before freeing the previous one.
_MAX_BATCH_BYTES = "1m"


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read stored pages, validating every file against the declared schema."""
    return read_checked(spark, schemas.PAGES, path, recursive=False)


def read_html_files(
    spark: SparkSession, root: str, session_date: date | None = None
) -> DataFrame:
    """Read one collection run saved as `<index_code>/<view_name>/<page_no>.html` under `root`.

    The files contain no date, so all pages are assigned `session_date`, which defaults to today.
    """
    raw_df = spark.read.text(
        root, wholetext=True, pathGlobFilter="*.html", recursiveFileLookup=True
    )
    path_parts = split(source_file(), "/")
    pages_df = raw_df.select(
        xxhash64(source_file()).alias("page_id"),
        element_at(path_parts, -3).alias("index_code"),
        element_at(path_parts, -2).alias("view_name"),
        substring_index(element_at(path_parts, -1), ".", 1).alias("page_no"),
        col("_metadata.file_modification_time").alias("stored_at"),
        col("value").alias("html"),
    )
    return schemas.conform(stamp_session(pages_df, session_date), schemas.PAGES)


def flatten_header(upper: Column, lower: Column) -> Column:
    """Merge two header rows, using the lower label and falling back to the upper if it is empty."""
    return zip_with(
        upper, lower, lambda top, bottom: coalesce(nullif(bottom, lit("")), top)
    )


def small_page_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batches sent to Python workers to about 1 MB.

    This keeps worker memory independent of task size. A page over the limit is still sent whole.
    """
    return session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _MAX_BATCH_BYTES
    )


def parse_page_tables(
    pages_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Parse each page into one row of `view_name`, `passthrough_cols`, `edges`, `labels`, `rows`.

    The sector view has two header rows; all other views have one. `labels` is null if a page has
    no table or is missing header rows. Each label and cell represents a run of columns, whose
    position is given by `run_start_column`.
    """
    input_df = repartition_if_small(
        pages_df.select("view_name", *passthrough_cols, "html")
    )
    schema = schemas.build_schema(
        *input_df.schema[:-1],
        edges=ArrayType(schemas.INT),
        grid=ArrayType(ArrayType(schemas.TEXT)),
    )
    header_rows = expr("if(view_name = 'sector', 2, 1)")
    return input_df.mapInArrow(html_grid.replace_html_with_grid, schema).select(
        "view_name",
        *passthrough_cols,
        "edges",
        flatten_header(get("grid", 0), get("grid", header_rows - 1)).alias("labels"),
        F.slice("grid", header_rows + 1, size("grid")).alias("rows"),
    )


def run_start_column(run_no: Column) -> Column:
    """Return a run's first column index in `parse_page_tables` output; fail on int32 overflow."""
    overflow_error = raise_error("a table has more columns than 32 bits can number")
    return coalesce(get("edges", run_no), overflow_error)


def column_labels() -> Column:
    """Expand the per-run labels from `parse_page_tables` into one label per column."""

    def repeat_label(label: Column, run_no: Column) -> Column:
        return array_repeat(
            label, run_start_column(run_no + 1) - run_start_column(run_no)
        )

    return flatten(transform("labels", repeat_label))


def page_cells(pages_df: DataFrame) -> DataFrame:
    """Return every non-header cell with its label, including footers and unknown columns."""
    run_no = col("run_no")
    chunk_start = col("part")
    run_end = run_start_column(run_no + 1) - 1
    chunk_end = chunk_start + least(run_end - chunk_start, lit(_COLUMNS_PER_CHUNK - 1))
    return (
        parse_page_tables(pages_df, ["page_id"])
        .selectExpr(
            "*", "size(rows) AS row_count", "posexplode(rows) AS (row_no, cells)"
        )
        .selectExpr("*", "posexplode(cells) AS (run_no, cell_text)")
        .withColumn(
            "part",
            explode(
                sequence(run_start_column(run_no), run_end, lit(_COLUMNS_PER_CHUNK))
            ),
        )
        .withColumn("col_no", explode(sequence(chunk_start, chunk_end)))
        .selectExpr(
            "page_id",
            "row_no",
            "col_no",
            "row_count",
            "labels[run_no] AS label",
            "cell_text",
        )
    )


def page_body_rows(
    pages_df: DataFrame,
    views: Sequence[str] = tuple(VIEW_LABELS),
    footer_rows: int = FOOTER_ROWS,
) -> DataFrame:
    """Return the rows between each page's header and footer, with a string column per known label.

    Columns are resolved by label once per page, so their order on the page does not matter.
    Columns missing from a page or its view are null.
    """
    key_cols = ["page_id", "index_code", "session_date"]
    names = list(dict.fromkeys(name for view in views for name in VIEW_LABELS[view]))
    tables_df = parse_page_tables(
        pages_df.filter(col("view_name").isin(*views)), key_cols
    )
    positions_df = tables_df.withColumns(
        {name: _label_position(name) for name in names}
    )
    body_sql = f"slice(rows, 1, greatest(size(rows) - {footer_rows}, 0))"
    return positions_df.selectExpr(
        "*", f"posexplode({body_sql}) AS (row_no, cells)"
    ).selectExpr(
        "view_name",
        *key_cols,
        "row_no",
        *(f"get(cells, {name}) AS {name}" for name in names),
    )


def _label_position(name: str) -> Column:
    """Return a column's zero-based position in `labels`; negative or null if it is missing."""
    labels = [
        when(col("view_name") == view, columns[name])
        for view, columns in VIEW_LABELS.items()
        if name in columns
    ]
    return (array_position("labels", coalesce(*labels)) - 1).cast("int")
