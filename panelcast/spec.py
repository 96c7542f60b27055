"""Description of a panel: which columns identify a series, the time axis and the target."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PanelSpec:
    """Names the series keys, the daily time column and the target column of a long panel.

    Window operators assume non-null keys, one row per (keys, time) and a dense daily grid;
    the repair operators establish those properties.
    """

    keys: tuple[str, ...] = ("store_nbr", "family")
    time: str = "date"
    target: str = "sales"

    def window(self, descending: bool = False) -> WindowSpec:
        """Rows of one series in time order (a keyless panel is one series)."""
        order = F.col(self.time).desc() if descending else F.col(self.time)
        if not self.keys:
            return Window.orderBy(order)
        return Window.partitionBy(*self.keys).orderBy(order)

    def series(self) -> WindowSpec:
        """All rows of one series, unordered."""
        return Window.partitionBy(*self.keys)

    def key_cols(self) -> list[Column]:
        return [F.col(k) for k in self.keys]

    def row_key(self) -> list[str]:
        return [*self.keys, self.time]


SALES = PanelSpec()
