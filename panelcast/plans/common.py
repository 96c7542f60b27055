"""Shared building blocks of the jobs: the prepared panel and its SQL statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.repair import current_sales as resolve_current, sales_panel
from panelcast.sources import read_input
from panelcast.spec import SALES

DEFAULT_CUTOFF = "2023-01-01"

# DuckDB: the current version of every (store, family, day).
CURRENT_SALES_SQL = """
SELECT id, date, store_nbr, family, sales, onpromotion, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY store_nbr, family, date
                               ORDER BY loaded_at DESC, id DESC) AS _rn
  FROM store_sales
) WHERE _rn = 1
"""

# DuckDB common table expressions ending in ``panel``: the zero-filled daily panel.
PANEL_CTES = f"""
cur AS ({CURRENT_SALES_SQL}),
spans AS (SELECT store_nbr, family, min(date) AS lo, max(date) AS hi FROM cur GROUP BY store_nbr, family),
grid AS (SELECT store_nbr, family,
                CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
         FROM spans),
panel AS (
  SELECT g.store_nbr, g.family, g.date,
         CASE WHEN c.id IS NULL THEN 0.0 ELSE c.sales END AS sales,
         CASE WHEN c.id IS NULL THEN CAST(0 AS BIGINT) ELSE c.onpromotion END AS onpromotion
  FROM grid g LEFT JOIN cur c
    ON g.store_nbr = c.store_nbr AND g.family = c.family AND g.date = c.date
)
"""


def load_current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_current(read_input(spark, data_dir, "store_sales"))


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared sales panel of ``data_dir``: current rows, zero-filled daily grid."""
    return sales_panel(read_input(spark, data_dir, "store_sales"), SALES)


def lag_sql(col: str, lags: int = 28, lead_time: int = 1, as_array: bool = False, alias: str | None = None) -> str:
    """DuckDB expressions for the lags of ``col`` over each series."""
    win = "OVER (PARTITION BY store_nbr, family ORDER BY date)"
    exprs = [f"lag({col}, {i}) {win}" for i in range(lead_time, lead_time + lags)]
    if as_array:
        return f"[{', '.join(exprs)}] AS {alias or col + '_lags'}"
    return ", ".join(f"{e} AS {col}_lag_{i}" for e, i in zip(exprs, range(lead_time, lead_time + lags)))


def target_sql(steps: int = 7, col: str = "sales") -> str:
    win = "OVER (PARTITION BY store_nbr, family ORDER BY date)"
    return ", ".join(f"lead({col}, {h - 1}) {win} AS multi_step_{h}" for h in range(1, steps + 1))
