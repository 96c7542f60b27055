"""Seasonal and naive baseline forecasters.

Nothing is fitted: each baseline is a projection over the lag columns
``{target}_lag_i`` of an origin row.  Step h forecasts the origin day plus h - 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.scalar import mean_if_all_present, mean_of_present


def _lag(prefix: str, i: int) -> Column:
    return F.col(f"{prefix}_lag_{i}")


def last_value(horizon: int = 7, prefix: str = "sales") -> dict[str, Column]:
    """Every step repeats the previous day's value."""
    return {f"pred_{h}": _lag(prefix, 1) for h in range(1, horizon + 1)}


def moving_average(horizon: int = 7, window: int = 7, prefix: str = "sales") -> dict[str, Column]:
    """Every step is the mean of the present values among the last ``window`` days."""
    avg = mean_of_present([_lag(prefix, i) for i in range(1, window + 1)])
    return {f"pred_{h}": avg for h in range(1, horizon + 1)}


def seasonal_lag(h: int, period: int, cycle: int = 1) -> int:
    """The lag holding the same phase of the season as step h, ``cycle`` seasons back."""
    return period * cycle - ((h - 1) % period)


def seasonal_naive(horizon: int = 7, period: int = 7, prefix: str = "sales") -> dict[str, Column]:
    """Each step repeats the value one season earlier."""
    return {f"pred_{h}": _lag(prefix, seasonal_lag(h, period)) for h in range(1, horizon + 1)}


def seasonal_average(horizon: int = 7, period: int = 7, cycles: int = 4,
                     prefix: str = "sales") -> dict[str, Column]:
    """Each step is the mean of the same phase over the last ``cycles`` seasons; null if any
    of them is missing."""
    return {f"pred_{h}": mean_if_all_present([_lag(prefix, seasonal_lag(h, period, c))
                                              for c in range(1, cycles + 1)])
            for h in range(1, horizon + 1)}


# The four baselines compared by the backtest, by method name.
BASELINES = {
    "last_value": lambda horizon=7, prefix="sales": last_value(horizon, prefix),
    "moving_average_7": lambda horizon=7, prefix="sales": moving_average(horizon, 7, prefix),
    "seasonal_naive_7": lambda horizon=7, prefix="sales": seasonal_naive(horizon, 7, prefix),
    "seasonal_average_4w": lambda horizon=7, prefix="sales": seasonal_average(horizon, 7, 4, prefix),
}


def predict(df: DataFrame, preds: dict[str, Column], keep=()) -> DataFrame:
    """Project ``keep`` columns and the prediction columns."""
    return df.select(*keep, *[c.cast("double").alias(n) for n, c in preds.items()])
