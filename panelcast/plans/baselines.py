"""Baseline forecasting jobs: the four baselines, their backtest and its breakdowns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.baselines import (
    BASELINES, last_value, moving_average, predict, seasonal_average, seasonal_naive,
)
from panelcast.operators.evaluate import abs_error_sum, as_date, every_nth_origin, targets
from panelcast.operators.windows import lag_columns, target_columns
from panelcast.plans.common import DEFAULT_CUTOFF, PANEL_CTES, lag_sql, load_panel, target_sql
from panelcast.session import job_folder
from panelcast.sources import SnapshotTable, read_input
from panelcast.spec import SALES

KEYS = ["store_nbr", "family", "date"]
HORIZON = 7
LAGS = 28


def baseline_frame(panel: DataFrame, lags: int = LAGS, horizon: int = HORIZON,
                   extra: dict[str, F.Column] | None = None) -> DataFrame:
    """Panel rows with their sales lags and multi-step targets, and columns ``extra`` over the
    same window."""
    cols = {**lag_columns(SALES, "sales", lags, 1), **target_columns(SALES, horizon, 0), **(extra or {})}
    return panel.select(*KEYS, *[c.alias(n) for n, c in cols.items()])


def _baseline_query(preds) -> callable:
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        frame = baseline_frame(load_panel(spark, data_dir))
        return predict(frame, preds, KEYS)
    return run


def last_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every step of the seven-day forecast repeats the previous day's sales."""
    return _baseline_query(last_value(HORIZON))(spark, data_dir)


def moving_average_forecast(spark: SparkSession, data_dir: str, window: int = 7) -> DataFrame:
    """Every step is the mean of the present sales of the previous ``window`` days."""
    return _baseline_query(moving_average(HORIZON, window))(spark, data_dir)


def seasonal_naive_forecast(spark: SparkSession, data_dir: str, period: int = 7) -> DataFrame:
    """Each step repeats the sales of the same weekday one week earlier."""
    return _baseline_query(seasonal_naive(HORIZON, period))(spark, data_dir)


def seasonal_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each step is the mean sales of the same weekday over the previous four weeks."""
    return _baseline_query(seasonal_average(HORIZON, 7, 4))(spark, data_dir)


def test_origins(frame: DataFrame, cutoff=DEFAULT_CUTOFF, lags: int = LAGS, horizon: int = HORIZON) -> DataFrame:
    """Origins on or after ``cutoff`` whose targets and lags are all known."""
    known = [F.col(c).isNotNull() for c in [*targets(horizon), *[f"sales_lag_{i}" for i in range(1, lags + 1)]]]
    cond = F.col("date") >= F.lit(as_date(cutoff))
    for k in known:
        cond = cond & k
    return frame.where(cond)


def method_errors(horizon: int = HORIZON, prefix: str = "sales") -> dict[str, F.Column]:
    out = {}
    for method, make in BASELINES.items():
        p = make(horizon, prefix)
        terms = [F.abs(F.col(f"multi_step_{h}") - p[f"pred_{h}"]) for h in range(1, horizon + 1)]
        out[method] = sum(terms[1:], terms[0])
    return out


def baseline_scores(test: DataFrame, by=(), horizon: int = HORIZON) -> DataFrame:
    """(by..., method, origins, mae) of every baseline over ``test``, from one aggregation."""
    errors = method_errors(horizon)
    agg = test.groupBy(*by).agg(F.count(F.lit(1)).alias("origins"),
                                *[F.sum(e).alias(m) for m, e in errors.items()])
    long = agg.unpivot([*by, "origins"], list(errors), "method", "total")
    return long.select("method", *by, F.col("origins").cast("long"),
                       F.try_divide(F.col("total"), F.col("origins") * horizon).cast("double").alias("mae"))


def baseline_backtest(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF,
                      output: str | None = None) -> DataFrame:
    """Frame the prepared panel, split at ``cutoff``, forecast seven days with the four
    baselines and score each by mean absolute error; the scores table is written to
    ``output`` (default: a fresh folder below the checkpoint root) and read back."""
    test = test_origins(baseline_frame(load_panel(spark, data_dir)), cutoff)
    scores = baseline_scores(test)
    if not scores.isStreaming and output is not False:
        table = SnapshotTable(spark, output or job_folder(spark, "baseline_backtest"))
        table.write(scores.coalesce(1))
        scores = table.read()
    return scores.select("method", "origins", "mae")


def backtest_test_origins(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The framed test origins the backtest scores: on or after ``cutoff``, all lags and
    targets known."""
    return test_origins(baseline_frame(load_panel(spark, data_dir)), cutoff)


def baseline_mae_by_family(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Baseline accuracy per product family over the backtest's test origins."""
    test = test_origins(baseline_frame(load_panel(spark, data_dir)), cutoff)
    return baseline_scores(test, by=["family"]).select("method", "family", "origins", "mae")


def baseline_mae_by_step(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Error of every baseline at each forecast step over the backtest's test origins, to
    show how accuracy decays with the horizon.  One aggregation computes all methods and
    steps; the result is unpivoted to (method, step, origins, mae)."""
    test = backtest_test_origins(spark, data_dir, cutoff)
    sums = {}
    for method, make in BASELINES.items():
        p = make(HORIZON)
        for h in range(1, HORIZON + 1):
            sums[f"{method}|{h}"] = F.avg(F.abs(F.col(f"multi_step_{h}") - p[f"pred_{h}"]))
    wide = test.agg(F.count(F.lit(1)).alias("origins"), *[e.alias(n) for n, e in sums.items()])
    long = wide.unpivot(["origins"], list(sums), "_cell", "mae")
    return long.select(F.split("_cell", "[|]")[0].alias("method"), F.split("_cell", "[|]")[1].cast("int").alias("step"),
                       F.col("origins").cast("long"), F.col("mae").cast("double"))


def aligned_forecasts(test: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """One row per method, origin and step with target date, actual and prediction."""
    entries = []
    for method, make in BASELINES.items():
        p = make(horizon)
        for h in range(1, horizon + 1):
            entries.append(F.struct(F.lit(method).alias("method"), F.lit(h).alias("step"),
                                    F.col(f"multi_step_{h}").cast("double").alias("actual"),
                                    p[f"pred_{h}"].cast("double").alias("prediction")))
    out = test.select("store_nbr", "family", F.col("date").alias("origin"), F.inline(F.array(*entries)))
    return out.select("method", "store_nbr", "family", "origin", F.col("step").cast("int"),
                      F.date_add("origin", F.col("step") - 1).alias("target_date"), "actual", "prediction")


def forecast_actual_alignment(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Each baseline forecast step beside its target date and actual sales."""
    return aligned_forecasts(test_origins(baseline_frame(load_panel(spark, data_dir)), cutoff))


def baseline_forecast_paths(spark: SparkSession, data_dir: str, method: str = "seasonal_average_4w",
                            series=None, every: int = 1, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Forecast paths of one method for chosen series (default all), every n-th test origin."""
    test = test_origins(baseline_frame(load_panel(spark, data_dir)), cutoff)
    if series is not None:
        chosen = spark.createDataFrame(list(series), "store_nbr bigint, family string")
        test = test.join(F.broadcast(chosen), ["store_nbr", "family"], "left_semi")
    long = aligned_forecasts(test).where(F.col("method") == method)
    return every_nth_origin(long, ["method", "store_nbr", "family"], "origin", every)


def seasonal_average_requests(spark: SparkSession, data_dir: str, weeks: int = 4) -> DataFrame:
    """Answer forecast requests with the mean sales of the same weekday over the last
    ``weeks`` weeks before the forecast origin (the earliest requested day).

    Only the history window the answer needs is read: the origin is one scalar aggregate,
    and current rows are scanned with a pushed-down date range.  Whether a day lies on a
    series' zero-filled grid comes from the series' span (a small per-series aggregate).
    """
    requests = read_input(spark, data_dir, "forecast_requests")
    bounds = requests.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    empty = "id bigint, store_nbr bigint, family string, date date, prediction double"
    if bounds["lo"] is None:
        return spark.createDataFrame([], empty)
    origin, last = bounds["lo"], bounds["hi"]
    first_cycle_max = (last - origin).days // 7 + 1
    earliest = origin - dt.timedelta(days=7 * (first_cycle_max + weeks - 1))
    history = history_values(spark, data_dir, earliest, origin)
    diff = F.datediff(F.col("date"), F.lit(origin))
    first_cycle = F.floor(diff / 7) + 1
    wanted = requests.select(
        "id", "store_nbr", "family", "date",
        F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("_j")) \
        .withColumn("_day", F.date_sub(F.col("date"), ((first_cycle + F.col("_j")) * 7).cast("int")))
    joined = wanted.join(history, (wanted.store_nbr == history.h_store) & (wanted.family == history.h_family)
                         & (wanted._day == history.h_date), "left")
    out = joined.groupBy("id", "store_nbr", "family", "date").agg(
        F.count("h_sales").alias("_n"), F.avg("h_sales").alias("_avg"))
    return out.select("id", "store_nbr", "family", "date",
                      F.when(F.col("_n") == weeks, F.col("_avg")).cast("double").alias("prediction"))


def history_values(spark: SparkSession, data_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    """Zero-filled panel sales on days in [start, end) without building the whole panel:
    current rows of that window, plus zeros for grid days inside a series' span."""
    from panelcast.operators.repair import current_sales
    sales = read_input(spark, data_dir, "store_sales")
    spans = sales.groupBy("store_nbr", "family").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    window = current_sales(sales.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))))
    days = spans.select("store_nbr", "family", F.explode(F.sequence(
        F.greatest(F.col("lo"), F.lit(start)), F.least(F.col("hi"), F.lit(end - dt.timedelta(days=1))))).alias("date")) \
        .where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    grid = days.join(window.select("store_nbr", "family", "date", "sales", F.lit(True).alias("_seen")),
                     ["store_nbr", "family", "date"], "left")
    return grid.select(F.col("store_nbr").alias("h_store"), F.col("family").alias("h_family"),
                       F.col("date").alias("h_date"),
                       F.when(F.col("_seen"), F.col("sales")).otherwise(F.lit(0.0)).alias("h_sales"))


# DuckDB: the same baselines over the panel.
_FRAME_SQL = f"""
WITH {PANEL_CTES},
frame AS (SELECT store_nbr, family, date, {lag_sql('sales')}, {target_sql()} FROM panel)
"""


def _pred_sql(method: str) -> list[str]:
    out = []
    for h in range(1, HORIZON + 1):
        if method == "last_value":
            e = "sales_lag_1"
        elif method == "moving_average_7":
            lags = [f"sales_lag_{i}" for i in range(1, 8)]
            e = ("(" + " + ".join(f"coalesce({c}, 0)" for c in lags) + ") / nullif("
                 + " + ".join(f"CASE WHEN {c} IS NULL THEN 0 ELSE 1 END" for c in lags) + ", 0)")
        elif method == "seasonal_naive_7":
            e = f"sales_lag_{7 - (h - 1) % 7}"
        else:
            e = "(" + " + ".join(f"sales_lag_{7 * c - (h - 1) % 7}" for c in range(1, 5)) + ") / 4.0"
        out.append(f"CAST({e} AS DOUBLE)")
    return out


def _forecast_sql(method: str) -> str:
    cols = ", ".join(f"{e} AS pred_{h}" for h, e in enumerate(_pred_sql(method), 1))
    return f"{_FRAME_SQL} SELECT store_nbr, family, date, {cols} FROM frame"


LAST_VALUE_FORECAST_SQL = _forecast_sql("last_value")
MOVING_AVERAGE_FORECAST_SQL = _forecast_sql("moving_average_7")
SEASONAL_NAIVE_FORECAST_SQL = _forecast_sql("seasonal_naive_7")
SEASONAL_AVERAGE_FORECAST_SQL = _forecast_sql("seasonal_average_4w")

_TEST_SQL = _FRAME_SQL + """,
test AS (SELECT * FROM frame WHERE date >= DATE '2023-01-01' AND {known})
""".format(known=" AND ".join(f"{c} IS NOT NULL" for c in
                              [f"multi_step_{h}" for h in range(1, 8)] + [f"sales_lag_{i}" for i in range(1, 29)]))


def _aligned_sql() -> str:
    parts = []
    for method in BASELINES:
        for h, e in enumerate(_pred_sql(method), 1):
            parts.append(f"SELECT '{method}' AS method, store_nbr, family, date AS origin, CAST({h} AS INTEGER) AS step, "
                         f"CAST(date + INTERVAL {h - 1} DAY AS DATE) AS target_date, "
                         f"CAST(multi_step_{h} AS DOUBLE) AS actual, {e} AS prediction FROM test")
    return " UNION ALL ".join(parts)


FORECAST_ACTUAL_ALIGNMENT_SQL = _TEST_SQL + f"SELECT * FROM ({_aligned_sql()})"

BASELINE_BACKTEST_SQL = _TEST_SQL + f""", aligned AS ({_aligned_sql()})
SELECT m.method, CAST((SELECT count(*) FROM test) AS BIGINT) AS origins,
       CAST(avg(abs(actual - prediction)) AS DOUBLE) AS mae
FROM ({" UNION ALL ".join(f"SELECT '{m}' AS method" for m in BASELINES)}) m
LEFT JOIN aligned a ON a.method = m.method
GROUP BY m.method
"""

BASELINE_MAE_BY_FAMILY_SQL = _TEST_SQL + f""", aligned AS ({_aligned_sql()})
SELECT method, family, CAST(count(*) / 7 AS BIGINT) AS origins, CAST(avg(abs(actual - prediction)) AS DOUBLE) AS mae
FROM aligned GROUP BY method, family
"""

BASELINE_MAE_BY_STEP_SQL = _TEST_SQL + f""", aligned AS ({_aligned_sql()})
SELECT method, step, CAST((SELECT count(*) FROM test) AS BIGINT) AS origins,
       CAST(avg(abs(actual - prediction)) AS DOUBLE) AS mae
FROM aligned GROUP BY method, step
"""

BASELINE_FORECAST_PATHS_SQL = _TEST_SQL + f"""
SELECT * FROM ({_aligned_sql()}) WHERE method = 'seasonal_average_4w'
"""

SEASONAL_AVERAGE_REQUESTS_SQL = f"""
WITH {PANEL_CTES},
origin AS (SELECT min(date) AS o FROM forecast_requests),
wanted AS (
  SELECT r.id, r.store_nbr, r.family, r.date, j,
         CAST(r.date - INTERVAL (7 * (floor(datediff('day', o.o, r.date) / 7) + 1 + j)) DAY AS DATE) AS day
  FROM forecast_requests r, origin o, (SELECT unnest(range(4)) AS j)
)
SELECT w.id, w.store_nbr, w.family, w.date,
       CAST(CASE WHEN count(p.sales) = 4 THEN avg(p.sales) END AS DOUBLE) AS prediction
FROM wanted w LEFT JOIN panel p ON p.store_nbr = w.store_nbr AND p.family = w.family AND p.date = w.day
GROUP BY w.id, w.store_nbr, w.family, w.date
"""
