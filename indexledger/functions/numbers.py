"""Parse Brazilian-format numbers: dot as thousands separator, comma as decimal separator."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, when

_INTEGER_REGEX = r"\A-?[0-9]+\z"
_DECIMAL_REGEX = r"\A-?[0-9]+(,[0-9]+)?\z"


def parse_grouped_integer(text: Column) -> Column:
    """Read `4.394.245.879` as a 64-bit integer; unreadable text is null.

    The dots are removed without checking where they stand.
    """
    digits = replace(text, lit("."))
    return when(digits.rlike(_INTEGER_REGEX), digits.try_cast("long"))


def parse_decimal_comma(text: Column) -> Column:
    """Parse text such as `1.234,5` as a double, with any number of decimals; null if unparsable."""
    digits = replace(text, lit("."))
    number = replace(digits, lit(","), lit(".")).try_cast("double")
    return when(digits.rlike(_DECIMAL_REGEX), number)
