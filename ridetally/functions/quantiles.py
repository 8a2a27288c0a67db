"""Quantiles and outlier bounds for box plots.

Quantile p of n sorted values is at the 1-based rank n * p + 0.5, clamped to 1..n and linearly
interpolated (Hazen's method). Spark's `percentile` uses a different method. For integer cents,
quartiles and fences are multiples of 1/8, so the double arithmetic here is exact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, floor, get, greatest, least, lit

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def quantile_rank(size: Column, p: float) -> Column:
    """Return the 1-based, possibly fractional rank of quantile `p` among `size` values."""
    return least(greatest(size * p + 0.5, lit(1.0)), size)


def quantile_weight(
    frequency: Column, end_rank: Column, size: Column, p: float
) -> Column:
    """Return the weight in quantile `p` of the `frequency` equal values ending at `end_rank`.

    The quantile is the weighted sum of the distinct values, so it can be computed from a
    histogram without collecting every value.
    """
    rank = quantile_rank(size, p)
    return greatest(
        least(rank, end_rank) - greatest(rank - 1, end_rank - frequency), lit(0.0)
    )


def sorted_quantile(
    values: Column, p: float, start: Column | int = 0, size: Column | None = None
) -> Column:
    """Return quantile `p` of an ascending array, or of its `size` elements from index `start`."""
    index = quantile_rank(F.size(values) if size is None else size, p) + (start - 1)
    lower = get(values, floor(index).cast("int"))
    upper = get(values, ceil(index).cast("int"))
    return lower + (upper - lower) * (index % 1)


def outlier_bounds(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences. Values strictly outside them are outliers."""
    margin = (q3 - q1) * IQR_MULTIPLIER
    return q1 - margin, q3 + margin
