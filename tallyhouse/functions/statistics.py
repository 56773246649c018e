"""Statistics with deterministic tie-breaking, so that results do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)


def lower_median(values: Column | str) -> Column:
    """Return an array's median (the lower middle value for even sizes), or null if it is empty."""
    return get(sort_array(values), shiftright(size(values) - 1, 1))


def weighted_mode(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count, using the smallest value on ties."""
    candidate = struct(-col(count_col), col(value_col).alias("value"))
    return F.min(when(isnotnull(value_col), candidate))["value"]
