"""Column expressions: calendar and Fourier terms, series ids, row-wise means, clipping."""

from panelcast.functions.calendar import (
    calendar_columns, day_flags, fourier_columns, iso_week_year, weekday_monday0,
)
from panelcast.functions.scalar import (
    clip_lower, mean_of_present, mean_if_all_present, nan_to_null, series_id,
)

__all__ = [
    "calendar_columns", "day_flags", "fourier_columns", "iso_week_year", "weekday_monday0",
    "clip_lower", "mean_of_present", "mean_if_all_present", "nan_to_null", "series_id",
]
