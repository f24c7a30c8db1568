"""Collection dates, which snapshot files and their names spell as `dd-MM-yyyy`."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_format, left, lit, right, when

DATE_PATTERN = "dd-MM-yyyy"
_DATE_REGEX = r"\A[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}\z"


def parse_session_date(text: Column) -> Column:
    """Read a real day written exactly `dd-MM-yyyy`; anything else is null.

    Casting the rearranged bytes is faster than a pattern parser, and it does not depend on the
    session's time zone or parser policy.
    """
    raw = text.cast("binary")
    iso_text = concat(raw.substr(7, 4), raw.substr(3, 4), raw.substr(1, 2)).cast(
        "string"
    )
    return when(text.rlike(_DATE_REGEX), iso_text.try_cast("date"))


def format_session_date(day: Column) -> Column:
    """Write a date as `dd-MM-yyyy`."""
    return date_format(day, DATE_PATTERN)


def date_in_file_name(object_key: Column) -> Column:
    """The day that a key such as `IDX/14-03-2024.parquet` is named after, or null."""
    return parse_session_date(left(right(object_key, lit(18)), lit(10)))


def date_as_text(day: date) -> str:
    """Spell one known day the way snapshot files do."""
    return f"{day.day:02}-{day.month:02}-{day.year:04}"
