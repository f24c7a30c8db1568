"""Audits of collected pages and their cells, intended to run before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, explode, expr, lit

from indexledger.functions.numbers import parse_grouped_integer
from indexledger.operators import views
from indexledger.operators.groups import with_group_aggregates
from indexledger.operators.holdings import SNAPSHOT_KEY
from indexledger.session import materialize
from indexledger.sources.pages import VIEW_LABELS, column_labels, parse_page_tables

_JOIN_PROBLEM = """
    CASE
        WHEN ticker IS NULL THEN 'null_ticker'
        WHEN sector_rows = 0 THEN 'ticker_only'
        WHEN ticker_rows = 0 THEN 'sector_only'
        WHEN ticker_rows > 1 OR sector_rows > 1 THEN 'multiplied'
        WHEN weight_texts > 1 THEN 'weight_differs'
    END
"""
_FOOTER_STATUS = """
    CASE
        WHEN difference IS NULL THEN 'unknown'
        WHEN difference = 0 THEN 'ok'
        WHEN difference < 0 THEN 'short'
        ELSE 'over'
    END
"""


def capture_gaps(pages: DataFrame) -> DataFrame:
    """Count missing, duplicate and blank pages per index, date and view.

    Both views are listed for every index and date with any page, so missing views are reported too.
    """
    audited_views = explode(lit(list(VIEW_LABELS))).alias("audited_view")
    view_stats = (
        pages.selectExpr(
            *SNAPSHOT_KEY, "view_name", "page_no", "coalesce(html, '') = '' AS is_blank"
        )
        .select("*", audited_views)
        .withColumn("page_no", expr("if(view_name = audited_view, page_no, NULL)"))
        .groupBy(*SNAPSHOT_KEY, col("audited_view").alias("view_name"), "page_no")
        .agg(
            expr("count(page_no) AS captures"),
            expr("count(page_no) FILTER (WHERE is_blank) AS blanks"),
        )
        .groupBy(*SNAPSHOT_KEY, "view_name")
        .agg(
            expr("sum(captures) AS page_count"),
            expr("max(page_no) AS last_page_no"),
            expr("greatest(max(page_no), 0) - count_if(page_no >= 1) AS missing_pages"),
            expr("sum(captures) - count(page_no) AS repeated_pages"),
            expr("sum(blanks) AS blank_pages"),
        )
    )
    return view_stats.selectExpr(
        "*",
        "page_count > 0 AND missing_pages + repeated_pages + blank_pages = 0 AS is_clean",
    )


def header_layouts(pages: DataFrame) -> DataFrame:
    """List each view's header layouts to detect schema drift (added, dropped or moved columns).

    A layout is the column labels joined by `|`, or null for pages without a complete header.
    `is_usual` marks the layout with the most pages.
    """
    layouts = (
        parse_page_tables(pages, SNAPSHOT_KEY)
        .withColumn("labels", column_labels())
        .groupBy("view_name", array_join("labels", "|", "").alias("layout"))
        .agg(
            expr("count(*) AS page_count"),
            expr("count(DISTINCT index_code) AS index_count"),
            expr("min(session_date) AS first_date"),
            expr("max(session_date) AS last_date"),
        )
    )
    most_common_layout = expr(
        "min_by(layout, (-page_count, layout)) FILTER (WHERE layout IS NOT NULL) usual"
    )
    # The layouts are read twice, so materialize them to avoid reparsing the pages.
    return with_group_aggregates(
        materialize(layouts, "layouts"), ["view_name"], most_common_layout
    ).selectExpr(*layouts.columns, "(layout = usual) IS TRUE AS is_usual")


def view_mismatches(body_rows: DataFrame) -> DataFrame:
    """Find tickers that joining the two views would drop, duplicate or give conflicting weights."""
    return (
        body_rows.groupBy(*views.VIEW_JOIN_KEY)
        .agg(
            expr("count_if(view_name = 'ticker') AS ticker_rows"),
            expr("count_if(view_name = 'sector') AS sector_rows"),
            expr(
                "count(DISTINCT weight_text) + max(int(weight_text IS NULL)) AS weight_texts"
            ),
        )
        .selectExpr(
            "* EXCEPT (weight_texts)",
            "if(ticker IS NULL, 0, ticker_rows * sector_rows) AS joined_rows",
            f"{_JOIN_PROBLEM} AS problem",
        )
        .filter("problem IS NOT NULL")
    )


def reconcile_footer_totals(ticker_cells: DataFrame) -> DataFrame:
    """Reconcile the sum of collected quantities per index and date against the footer total."""
    return (
        views.mark_footers(ticker_cells)
        .withColumn("quantity", parse_grouped_integer(col("quantity_text")))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            expr("count_if(from_end IS NULL) AS body_rows"),
            expr("count_if(from_end IS NULL AND quantity IS NULL) AS unread_rows"),
            expr(
                "coalesce(sum(quantity) FILTER (WHERE from_end IS NULL), 0) AS body_quantity"
            ),
            expr("max(quantity) FILTER (WHERE from_end = 2) AS stated_quantity"),
        )
        .selectExpr("*", "body_quantity - stated_quantity AS difference")
        .selectExpr("*", f"{_FOOTER_STATUS} AS status")
    )
