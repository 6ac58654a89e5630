"""Statistics over small array columns, such as arrays of daily values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def median(values: Column) -> Column:
    """Return the exact median of a non-empty array that contains no nulls."""
    sorted_values = F.sort_array(values)
    length = F.array_size(values)
    lower_idx = F.shiftright(length - 1, 1)
    upper_idx = F.shiftright(length, 1)
    return (F.get(sorted_values, lower_idx) + F.get(sorted_values, upper_idx)) / 2
