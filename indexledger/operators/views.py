"""Parse the raw cell text of the ticker and sector views into typed snapshot rows.

*Body rows* are table rows excluding footers. They have `view_name`, source metadata and one text
column per cell, and are read from stored pages or from tables of raw cell text.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, when

from indexledger import schemas
from indexledger.functions.numbers import parse_decimal_comma, parse_grouped_integer
from indexledger.operators.groups import join_many_to_many, top_n_per_group

# Every page ends with two footer rows: the index totals and the index divisor.
FOOTER_ROWS = 2
VIEW_JOIN_KEY = ["index_code", "session_date", "ticker"]

_ROW_KEY = ["page_id", "row_no"]
_NUMBER_PARSERS = {
    "quantity_text": parse_grouped_integer,
    "weight_text": parse_decimal_comma,
    "cum_weight_text": parse_decimal_comma,
}


def union_views(ticker_cells: DataFrame, sector_cells: DataFrame) -> DataFrame:
    """Union the cell rows of both views by column name, keeping duplicates."""
    return ticker_cells.withColumn("view_name", lit("ticker")).unionByName(
        sector_cells.withColumn("view_name", lit("sector")), allowMissingColumns=True
    )


def mark_footers(cells: DataFrame, footer_rows: int = FOOTER_ROWS) -> DataFrame:
    """Add `from_end`: 1 for a page's last row, 2 for the second to last, and null for body rows."""
    page_key = [name for name in ("view_name", "page_id") if name in cells.columns]
    footers = top_n_per_group(
        cells.select(*page_key, "row_no"),
        page_key,
        [desc("row_no")],
        footer_rows,
        "from_end",
    )
    return cells.join(footers, [*page_key, "row_no"], "left")


def trim_footers(cells: DataFrame, footer_rows: int = FOOTER_ROWS) -> DataFrame:
    """Drop the last `footer_rows` rows of each page, regardless of their content."""
    return mark_footers(cells, footer_rows).filter("from_end IS NULL").drop("from_end")


def ticker_rows(body_rows: DataFrame) -> DataFrame:
    """Return the typed rows of the ticker view. Unparsable numbers become null."""
    return body_rows.filter("view_name = 'ticker'").select(
        *_ROW_KEY,
        *VIEW_JOIN_KEY,
        "company",
        "share_class",
        parse_grouped_integer(col("quantity_text")).alias("quantity"),
        parse_decimal_comma(col("weight_text")).alias("weight_pct"),
    )


def sector_rows(body_rows: DataFrame) -> DataFrame:
    """Return the typed rows of the sector view. Cumulative weight is parsed, not recomputed."""
    return body_rows.filter("view_name = 'sector'").select(
        *_ROW_KEY,
        *VIEW_JOIN_KEY,
        "sector",
        parse_decimal_comma(col("weight_text")).alias("sector_weight_pct"),
        parse_decimal_comma(col("cum_weight_text")).alias("sector_cum_weight_pct"),
    )


def join_views(ticker_df: DataFrame, sector_df: DataFrame) -> DataFrame:
    """Join ticker rows to their sector rows.

    Unmatched tickers are dropped, and duplicate pages cause the join to fan out.
    """
    return join_many_to_many(ticker_df, sector_df, VIEW_JOIN_KEY).selectExpr(
        *schemas.SNAPSHOTS.names
    )


def snapshots(body_rows: DataFrame) -> DataFrame:
    """Build snapshot rows from the body rows of both views."""
    return join_views(ticker_rows(body_rows), sector_rows(body_rows))


def find_unparsable_numbers(body_rows: DataFrame) -> DataFrame:
    """Return the text and source location of each non-null numeric cell that fails to parse."""
    failure_columns = [
        when(parse(col(name)).isNull(), col(name)).alias(name)
        for name, parse in _NUMBER_PARSERS.items()
    ]
    source_key = ["view_name", *_ROW_KEY]
    return (
        body_rows.unpivot(
            [*source_key, "index_code", "session_date"],
            failure_columns,
            "column_name",
            "cell_text",
        )
        .filter("cell_text IS NOT NULL")
        .select(*source_key, "column_name", "index_code", "session_date", "cell_text")
    )
