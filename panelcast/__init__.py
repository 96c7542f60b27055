"""panelcast: multi-step forecasting of large daily panels on Spark.

A panel is a long table with one row per series and day.  Every operator in
this package is a DataFrame transformation or a ``pyspark.ml`` stage that
works across all series at once; nothing collects a panel to the driver.
"""

from panelcast.spec import PanelSpec, SALES

__all__ = ["PanelSpec", "SALES"]
