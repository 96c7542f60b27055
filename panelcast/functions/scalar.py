"""Small row-wise expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null, so aggregates and fills treat it as missing."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def series_id(*keys) -> Column:
    """Readable text id of a series: its key values joined by underscores."""
    return F.concat_ws("_", *[_col(k).cast("string") for k in keys])


def mean_of_present(cols) -> Column:
    """Row-wise mean of the non-null values among ``cols``; null if all are null."""
    cols = [_col(c) for c in cols]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols), F.lit(0.0))
    present = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cols), F.lit(0))
    return F.try_divide(total, present.cast("double"))


def mean_if_all_present(cols) -> Column:
    """Row-wise mean of ``cols``; null as soon as one of them is null."""
    cols = [_col(c) for c in cols]
    return sum(cols[1:], cols[0]) / F.lit(float(len(cols)))


def clip_lower(c, lower: float = 0.0) -> Column:
    """Raise values below ``lower`` to it; null stays null."""
    c = _col(c)
    return F.when(c < lower, F.lit(lower)).otherwise(c)
