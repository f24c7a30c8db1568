"""SQL queries and views over the published refined table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from indexledger.functions.dates import DATE_PATTERN

# Existing reports expect Portuguese column names and the date formatted as a string.
_LABELLED_VIEW_SQL = f"""
    CREATE OR REPLACE VIEW IDENTIFIER({{view}}) AS
    SELECT date_format(session_date, '{DATE_PATTERN}') AS Data,
           company AS empresa,
           sector AS Setor,
           total_quantity AS quantidade_total,
           previous_quantity AS quantidade_total_previous,
           quantity_change AS diff_quantidade
    FROM IDENTIFIER({{table}})
"""
_SECTOR_ACTIVITY_SQL = """
    SELECT sector,
           count(*) AS row_count,
           count(DISTINCT company) AS company_count,
           count_if(quantity_change > 0) AS increases,
           count_if(quantity_change < 0) AS decreases,
           coalesce(sum(quantity_change), 0) AS net_change
    FROM IDENTIFIER(:table)
    WHERE session_date BETWEEN :first AND :last
    GROUP BY sector
"""

_PUBLISHED_COMPANIES_SQL = """
    SELECT company, min(session_date) AS first_date, max(session_date) AS last_date,
           count(*) AS session_count, sum(row_count) AS row_count,
           max_by(quantity, session_date) AS last_quantity, coalesce(sum(change), 0) AS net_change
    FROM (SELECT company, session_date, count(*) AS row_count, sum(total_quantity) AS quantity,
                 sum(quantity_change) AS change
          FROM IDENTIFIER(:table) GROUP BY company, session_date)
    GROUP BY company
"""


def query_published_companies(spark: SparkSession, table: str) -> DataFrame:
    """Return each company's date range, latest total and net change from a refined table."""
    return spark.sql(_PUBLISHED_COMPANIES_SQL, {"table": table})


def query_sector_activity(
    spark: SparkSession, table: str, first: date, last: date
) -> DataFrame:
    """Summarize quantity changes per sector from `first` to `last`, inclusive.

    Partition pruning limits the scan to those dates.
    """
    return spark.sql(
        _SECTOR_ACTIVITY_SQL, {"table": table, "first": first, "last": last}
    )


def create_labelled_view(spark: SparkSession, table: str, view: str) -> None:
    """Create a view of the refined table with the Portuguese column names legacy queries use."""
    spark.sql(_LABELLED_VIEW_SQL, table=table, view=view)
