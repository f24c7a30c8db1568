"""Robust statistics for short numeric arrays, such as a fixed look-back window."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, get, shiftright, sort_array, zip_with


def array_median(values: Column) -> Column:
    """Return the median, averaging the middle two values for even sizes; null if empty."""
    sorted_values = sort_array(values)
    size = F.size(values)
    lower_idx = shiftright(size - 1, 1)
    upper_idx = shiftright(size, 1)
    return (
        get(sorted_values, lower_idx).cast("double") + get(sorted_values, upper_idx)
    ) / 2


def median_absolute_deviation(values: Column, centre: Column) -> Column:
    """Return the median absolute deviation of the values from `centre`."""
    # Pass the centre as an array so it is evaluated once per row rather than once per element.
    centres = array_repeat(centre, F.size(values))
    return array_median(zip_with(values, centres, lambda x, c: F.abs(x - c)))
