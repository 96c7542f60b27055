"""Calendar and annual Fourier features as built-in Spark expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_monday0(time) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(time))


def iso_week_year(time) -> Column:
    """ISO-8601 week-numbering year: the calendar year of the week's Thursday."""
    t = _col(time)
    return F.year(F.date_add(t, 3 - F.weekday(t)))


def day_flags(time) -> dict[str, Column]:
    """``weekend`` on Saturday and Sunday; ``payday`` on the 15th and the month's last day."""
    t = _col(time)
    return {
        "weekend": F.weekday(t) >= 5,
        "payday": (F.dayofmonth(t) == 15) | (t == F.last_day(t)),
    }


def calendar_columns(time) -> dict[str, Column]:
    """Year, month, day, day of week (Monday 0), ISO week, quarter and the day flags."""
    t = _col(time)
    cols = {
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "dayofweek": F.weekday(t),
        "weekofyear": F.weekofyear(t),
        "quarter": F.quarter(t),
    }
    cols.update(day_flags(t))
    return cols


def year_position(time) -> Column:
    """Position in the calendar year in [0, 1): (day of year - 1) / days in that year."""
    t = _col(time)
    days_in_year = F.dayofyear(F.make_date(F.year(t), F.lit(12), F.lit(31)))
    return (F.dayofyear(t) - 1).cast("double") / days_in_year


def fourier_columns(time, order: int = 10) -> dict[str, Column]:
    """``sin_k`` and ``cos_k`` of 2πk·u for k = 1..order, u the position in the year."""
    u = year_position(time)
    cols = {}
    for k in range(1, order + 1):
        cols[f"sin_{k}"] = F.sin(F.lit(2 * math.pi * k) * u)
    for k in range(1, order + 1):
        cols[f"cos_{k}"] = F.cos(F.lit(2 * math.pi * k) * u)
    return cols
