"""How the arrival of sales deliveries affects forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.baselines import BASELINES
from panelcast.operators.repair import densify, partitioned_by_series
from panelcast.plans.baselines import HORIZON, LAGS, baseline_frame, method_errors, test_origins
from panelcast.plans.common import DEFAULT_CUTOFF, PANEL_CTES, lag_sql, target_sql
from panelcast.sources import read_input
from panelcast.spec import SALES

FORECAST_HOUR = 12


def known_sales(sales: DataFrame) -> DataFrame:
    """The daily grid of current sales, with ``known``: the day's sales as they were known 1 to
    28 days later, at noon.

    Each delivery counts from the first noon after its arrival until a later one replaces it.
    So a day carries its own history, and a forecast's view of the past needs no copy of the
    panel.  Days without a known delivery, and null sales, count as 0.
    """
    version = F.struct("loaded_at", "id", "sales")
    days = partitioned_by_series(sales).groupBy(*SALES.row_key()).agg(F.max(version)["sales"].alias("sales"), F.collect_set(version).alias("versions"))
    days = densify(days, SALES, ["sales", "versions"])

    def seen(later):
        noon = F.timestamp_add("HOUR", F.lit(FORECAST_HOUR), F.date_add(F.col("date"), later).cast("timestamp_ntz"))
        arrived = F.filter("versions", lambda v: v["loaded_at"].cast("timestamp_ntz") < noon)
        return F.coalesce(F.array_max(arrived)["sales"], F.lit(0.0))

    return days.select(*SALES.row_key(), F.when(F.col("inserted"), 0.0).otherwise(F.col("sales")).alias("sales"),
                       F.transform(F.sequence(F.lit(1), F.lit(LAGS)), seen).alias("known"))


def point_in_time_backtest(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The baseline backtest with each forecast made from the deliveries that had arrived by noon
    of its day, beside the error with all deliveries (``final_mae``)."""
    days = known_sales(read_input(spark, data_dir, "store_sales"))
    window = SALES.window()
    framed = baseline_frame(days, extra={f"known_lag_{i}": F.lag("known", i).over(window)[i - 1] for i in range(1, LAGS + 1)})
    changed = F.greatest(*[(F.col(f"known_lag_{i}") != F.col(f"sales_lag_{i}")).cast("int") for i in range(1, LAGS + 1)])
    known, final = method_errors(prefix="known"), method_errors()
    sums = test_origins(framed, cutoff).agg(
        F.count("*").alias("origins"), F.coalesce(F.sum(changed), F.lit(0)).alias("changed_origins"),
        *[F.sum(known[m]).alias(f"known_{m}") for m in BASELINES], *[F.sum(final[m]).alias(f"final_{m}") for m in BASELINES])
    mean = lambda total: F.try_divide(F.col(total), F.col("origins") * HORIZON)
    return sums.select("origins", "changed_origins", F.inline(F.array(*[
        F.struct(F.lit(m).alias("method"), mean(f"known_{m}").alias("mae"), mean(f"final_{m}").alias("final_mae")) for m in BASELINES]))) \
        .select("method", "origins", "changed_origins", "mae", "final_mae")


def _backtest_sql() -> str:
    """Every origin and lag beside the latest delivery that had arrived."""
    mean = lambda lags: f"({' + '.join(lags)}) / {len(lags)}.0"
    steps = range(1, HORIZON + 1)
    predictions = {
        "last_value": lambda p, h: f"{p}[1]", "moving_average_7": lambda p, h: mean([f"{p}[{i}]" for i in range(1, 8)]),
        "seasonal_naive_7": lambda p, h: f"{p}[{8 - h}]", "seasonal_average_4w": lambda p, h: mean([f"{p}[{7 * c + 1 - h}]" for c in range(1, 5)])}
    error = lambda m, p: " + ".join(f"abs(multi_step_{h} - {predictions[m](p, h)})" for h in steps)
    return f"""
WITH {PANEL_CTES},
framed AS (SELECT store_nbr, family, date, {target_sql()}, {lag_sql('sales', as_array=True, alias='final')} FROM panel),
origins AS (SELECT * FROM framed WHERE date >= DATE '{DEFAULT_CUTOFF}' AND {' AND '.join(f'multi_step_{h} IS NOT NULL' for h in steps)}
            AND list_aggregate(final, 'count') = {LAGS}),
seen AS (
  SELECT o.store_nbr, o.family, o.date, i, coalesce(arg_max(struct_pack(s := s.sales), (s.loaded_at, s.id)).s, 0) AS sales
  FROM origins o, range(1, {LAGS + 1}) lags(i)
  LEFT JOIN store_sales s ON s.store_nbr = o.store_nbr AND s.family = o.family AND s.date = o.date - CAST(i AS INTEGER)
    AND s.loaded_at < CAST(o.date AS TIMESTAMP) + INTERVAL {FORECAST_HOUR} HOUR
  GROUP BY ALL),
known AS (SELECT store_nbr, family, date, list(sales ORDER BY i) AS known FROM seen GROUP BY ALL),
both_views AS (SELECT * FROM origins JOIN known USING (store_nbr, family, date))
{' UNION ALL '.join(f'''
SELECT '{m}' AS method, count(*) AS origins, count(*) FILTER (known <> final) AS changed_origins,
       avg({error(m, 'known')}) / {HORIZON} AS mae, avg({error(m, 'final')}) / {HORIZON} AS final_mae FROM both_views''' for m in predictions)}
"""


POINT_IN_TIME_BACKTEST_SQL = _backtest_sql()
