"""Jobs over the prepared panel: repair views, lag and target frames, row features,
profiles and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_columns, fourier_columns, iso_week_year
from panelcast.functions.scalar import mean_of_present, series_id
from panelcast.operators.evaluate import as_date, expanding_folds, split_origins
from panelcast.operators.repair import densify
from panelcast.operators.stages import fill_with_median, per_series
from panelcast.operators.windows import future_columns, lag_columns, target_columns, trend_column
from panelcast.plans.common import (
    CURRENT_SALES_SQL, DEFAULT_CUTOFF, PANEL_CTES, lag_sql, load_current_sales, load_panel, target_sql,
)
from panelcast.sources import read_input
from panelcast.spec import SALES

KEYS = ["store_nbr", "family", "date"]


def current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per store, family and day: the latest delivered version."""
    return load_current_sales(spark, data_dir)


def densify_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series on a complete daily grid between its own first and last day; inserted
    days have null values and ``inserted = true``."""
    cur = load_current_sales(spark, data_dir).select(*KEYS, "sales", "onpromotion")
    return densify(cur, SALES, ["sales", "onpromotion"])


def per_series_function(spark: SparkSession, data_dir: str, function=fill_with_median,
                        returns: str = "store_nbr bigint, family string, date date, sales double") -> DataFrame:
    """A user's function applied to the whole history of every series on its daily grid.

    It gets a series' rows in date order as a pandas frame and returns rows with the columns
    ``returns``; by default it fills missing sales with the series' median."""
    return per_series(densify_sales(spark, data_dir), function, returns)


def zero_fill_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared panel: missing days get zero sales and zero promotions."""
    return load_panel(spark, data_dir)


def sales_lags(spark: SparkSession, data_dir: str, lags: int = 28, lead_time: int = 1) -> DataFrame:
    """Sales of each series 1 to 28 days before each day; warm-up rows keep null lags."""
    panel = load_panel(spark, data_dir)
    return panel.select(*KEYS, *[c.cast("double").alias(n)
                                 for n, c in lag_columns(SALES, "sales", lags, lead_time).items()])


def multi_step_targets(spark: SparkSession, data_dir: str, steps: int = 7, lead_time: int = 0) -> DataFrame:
    """Sales on the origin day and the following days; origins with a null target are dropped."""
    panel = load_panel(spark, data_dir)
    cols = target_columns(SALES, steps, lead_time)
    return panel.select(*KEYS, *[c.cast("double").alias(n) for n, c in cols.items()]).dropna(subset=list(cols))


def future_promotion_steps(spark: SparkSession, data_dir: str, steps: int = 7) -> DataFrame:
    """Promotion counts on the origin day and the six following days, as known features."""
    panel = load_panel(spark, data_dir)
    return panel.select(*KEYS, *[c.alias(n) for n, c in future_columns(SALES, "onpromotion", steps).items()])


def series_trend_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based position of each row within its series, over the whole panel."""
    return load_panel(spark, data_dir).select(*KEYS, trend_column(SALES).alias("trend"))


def series_id_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text id per series: store number and family joined by an underscore."""
    sales = read_input(spark, data_dir, "store_sales")
    return sales.select("store_nbr", "family").distinct() \
                .select("store_nbr", "family", series_id("store_nbr", "family").alias("series_id"))


def panel_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dates of the panel (a grid day lies between a series' first and last day)."""
    return load_panel(spark, data_dir).select("date").distinct()


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day, weekday (Monday 0), ISO week, quarter, weekend and payday flags."""
    dates = panel_dates(spark, data_dir)
    return dates.select("date", *[c.alias(n) for n, c in calendar_columns("date").items()])


def bool_ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekend and payday flags as 0/1 numbers; null stays null."""
    cal = calendar_features(spark, data_dir)
    return cal.select("date", F.col("weekend").cast("double"), F.col("payday").cast("double"))


def fourier_terms(spark: SparkSession, data_dir: str, order: int = 10) -> DataFrame:
    """Ten sine and cosine pairs of the position of each panel date within its year."""
    dates = panel_dates(spark, data_dir)
    return dates.select("date", *[c.alias(n) for n, c in fourier_columns("date", order).items()])


def four_week_seasonal_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the present sales on the same weekday over the previous four weeks."""
    panel = load_panel(spark, data_dir)
    lags = lag_columns(SALES, "sales", 28, 1)
    value = mean_of_present([lags[f"sales_lag_{i}"] for i in (7, 14, 21, 28)])
    return panel.select(*KEYS, value.alias("average_sales_last_4_weeks"))


def sales_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` panel rows in store, family and date order."""
    return load_panel(spark, data_dir).orderBy("store_nbr", "family", "date").limit(n)


def slice_series_period(spark: SparkSession, data_dir: str, stores=None, families=None,
                        start=None, end=None) -> DataFrame:
    """Panel rows of chosen stores and families (default all) within [start, end]."""
    panel = load_panel(spark, data_dir)
    cond = F.lit(True)
    if stores is not None:
        cond = cond & F.col("store_nbr").isin(list(stores)) if stores else F.lit(False)
    if families is not None:
        cond = cond & F.col("family").isin(list(families)) if families else F.lit(False)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(as_date(end)))
    return panel.where(cond)


def cross_series_mean(panel: DataFrame, start=None, end=None) -> DataFrame:
    """Per date: number of series, mean sales and mean promotions over all series."""
    if start is not None:
        panel = panel.where(F.col("date") >= F.lit(as_date(start)))
    if end is not None:
        panel = panel.where(F.col("date") <= F.lit(as_date(end)))
    return panel.groupBy("date").agg(
        F.count(F.lit(1)).alias("series"),
        F.avg("sales").cast("double").alias("mean_sales"),
        F.avg("onpromotion").cast("double").alias("mean_onpromotion"))


def daily_cross_series_mean(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The aggregate daily series: count, mean sales and mean promotions per day."""
    return cross_series_mean(load_panel(spark, data_dir), start, end)


def monthly_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales and number of days of each series in each calendar month."""
    panel = load_panel(spark, data_dir)
    return panel.groupBy("store_nbr", "family", F.year("date").alias("year"), F.month("date").alias("month")) \
                .agg(F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("days"))


def weekly_layout(panel: DataFrame) -> DataFrame:
    return panel.select("store_nbr", "family", iso_week_year("date").alias("iso_year"),
                        F.weekofyear("date").alias("iso_week"), F.weekday("date").alias("day_of_week"), "sales")


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' sales laid out by ISO year, ISO week and day of week."""
    return weekly_layout(load_panel(spark, data_dir))


def weekly_profile_sample(spark: SparkSession, data_dir: str, n_weeks: int = 10, seed: int = 0) -> DataFrame:
    """The weekly profile for ``n_weeks`` ISO weeks per series chosen at random under ``seed``.

    A week's draw is a hash of the seed, the series and the week, so a series' choice never
    depends on other series; ranking by it within the series keeps the smallest draws.
    """
    layout = weekly_layout(load_panel(spark, data_dir))
    draw = F.xxhash64(F.lit(seed), "store_nbr", "family", "iso_year", "iso_week")
    from pyspark.sql import Window
    w = Window.partitionBy("store_nbr", "family").orderBy(draw, "iso_year", "iso_week")
    return layout.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= n_weeks).drop("_rank")


def centered_annual_trend(spark: SparkSession, data_dir: str, window: int = 365, min_periods: int = 183) -> DataFrame:
    """Centred one-year moving average of each series; null with fewer than 183 values."""
    from panelcast.operators.windows import moving_trend
    panel = load_panel(spark, data_dir).select(*KEYS, "sales")
    return moving_trend(panel, SALES, "sales", window, min_periods)


def linear_detrend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' sales minus its least-squares line over the row position."""
    from panelcast.operators.diagnostics import detrend
    panel = load_panel(spark, data_dir).select(*KEYS, "sales")
    return detrend(panel, SALES, "sales").select(*KEYS, "residual")


def origin_split(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF, purge: bool = False) -> DataFrame:
    """Label each origin with seven known targets 'train' or 'test' at ``cutoff``."""
    origins = multi_step_targets(spark, data_dir).select(*KEYS)
    return split_origins(origins, SALES, cutoff, purge).select(*KEYS, "split")


def expanding_time_folds(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF,
                         n_splits: int = 10, gap: int = 0) -> DataFrame:
    """Growing-prefix folds over the origin dates before ``cutoff``."""
    origins = multi_step_targets(spark, data_dir).where(F.col("date") < F.lit(as_date(cutoff)))
    return expanding_folds(origins.select("date").distinct(), "date", n_splits, gap)


# ---------------------------------------------------------------- DuckDB statements
_WIN = "OVER (PARTITION BY store_nbr, family ORDER BY date)"

CURRENT_SALES_QUERY_SQL = CURRENT_SALES_SQL

DENSIFY_SALES_SQL = f"""
WITH {PANEL_CTES}
SELECT g.store_nbr, g.family, g.date, c.sales, c.onpromotion, c.id IS NULL AS inserted
FROM grid g LEFT JOIN cur c ON g.store_nbr = c.store_nbr AND g.family = c.family AND g.date = c.date
"""

ZERO_FILL_SALES_SQL = f"WITH {PANEL_CTES} SELECT * FROM panel"

SALES_LAGS_SQL = f"WITH {PANEL_CTES} SELECT store_nbr, family, date, {lag_sql('sales')} FROM panel"

MULTI_STEP_TARGETS_SQL = f"""
WITH {PANEL_CTES}, t AS (SELECT store_nbr, family, date, {target_sql()} FROM panel)
SELECT * FROM t WHERE {' AND '.join(f'multi_step_{h} IS NOT NULL' for h in range(1, 8))}
"""

FUTURE_PROMOTION_STEPS_SQL = f"""
WITH {PANEL_CTES}
SELECT store_nbr, family, date,
  {', '.join(f'lead(onpromotion, {h - 1}) {_WIN} AS forward_looking_onpromotion_step_{h}' for h in range(1, 8))}
FROM panel
"""

SERIES_TREND_INDEX_SQL = f"""
WITH {PANEL_CTES}
SELECT store_nbr, family, date, CAST(row_number() {_WIN} - 1 AS INTEGER) AS trend FROM panel
"""

SERIES_ID_LABELS_SQL = """
SELECT DISTINCT store_nbr, family, CAST(store_nbr AS VARCHAR) || '_' || family AS series_id FROM store_sales
"""

CALENDAR_FEATURES_SQL = f"""
WITH {PANEL_CTES}, d AS (SELECT DISTINCT date FROM panel)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS dayofweek,
       CAST(weekofyear(date) AS INTEGER) AS weekofyear, CAST(quarter(date) AS INTEGER) AS quarter,
       isodow(date) >= 6 AS weekend, day(date) = 15 OR date = last_day(date) AS payday
FROM d
"""

BOOL_ORDINAL_ENCODE_SQL = f"""
WITH {PANEL_CTES}, d AS (SELECT DISTINCT date FROM panel)
SELECT date, CAST(isodow(date) >= 6 AS DOUBLE) AS weekend,
       CAST(day(date) = 15 OR date = last_day(date) AS DOUBLE) AS payday
FROM d
"""

FOURIER_TERMS_SQL = f"""
WITH {PANEL_CTES}, d AS (SELECT DISTINCT date FROM panel),
u AS (SELECT date, (dayofyear(date) - 1) / CAST(dayofyear(make_date(year(date), 12, 31)) AS DOUBLE) AS u FROM d)
SELECT date, {', '.join(f'sin(2 * pi() * {k} * u) AS sin_{k}' for k in range(1, 11))},
             {', '.join(f'cos(2 * pi() * {k} * u) AS cos_{k}' for k in range(1, 11))}
FROM u
"""

FOUR_WEEK_SEASONAL_MEAN_SQL = f"""
WITH {PANEL_CTES},
l AS (SELECT store_nbr, family, date, {', '.join(f'lag(sales, {i}) {_WIN} AS l{i}' for i in (7, 14, 21, 28))} FROM panel)
SELECT store_nbr, family, date,
  CAST(({' + '.join(f'coalesce(l{i}, 0)' for i in (7, 14, 21, 28))})
   / nullif({' + '.join(f'CASE WHEN l{i} IS NULL THEN 0 ELSE 1 END' for i in (7, 14, 21, 28))}, 0) AS DOUBLE)
   AS average_sales_last_4_weeks
FROM l
"""

SALES_PREVIEW_SQL = f"WITH {PANEL_CTES} SELECT * FROM panel ORDER BY store_nbr, family, date LIMIT 5"

SLICE_SERIES_PERIOD_SQL = f"WITH {PANEL_CTES} SELECT * FROM panel"

DAILY_CROSS_SERIES_MEAN_SQL = f"""
WITH {PANEL_CTES}
SELECT date, count(*) AS series, CAST(avg(sales) AS DOUBLE) AS mean_sales,
       CAST(avg(onpromotion) AS DOUBLE) AS mean_onpromotion
FROM panel GROUP BY date
"""

MONTHLY_SALES_TOTALS_SQL = f"""
WITH {PANEL_CTES}
SELECT store_nbr, family, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       sum(sales) AS total_sales, count(*) AS days
FROM panel GROUP BY ALL
"""

WEEKLY_PROFILE_SQL = f"""
WITH {PANEL_CTES}
SELECT store_nbr, family, CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(weekofyear(date) AS INTEGER) AS iso_week,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, sales
FROM panel
"""

CENTERED_ANNUAL_TREND_SQL = f"""
WITH {PANEL_CTES}
SELECT store_nbr, family, date, sales,
  CASE WHEN count(sales) OVER w >= 183 THEN avg(sales) OVER w END AS trend
FROM panel
WINDOW w AS (PARTITION BY store_nbr, family ORDER BY date ROWS BETWEEN 182 PRECEDING AND 182 FOLLOWING)
"""

LINEAR_DETREND_SQL = f"""
WITH {PANEL_CTES},
p AS (SELECT *, CAST(row_number() {_WIN} - 1 AS DOUBLE) AS t FROM panel),
f AS (SELECT store_nbr, family, coalesce(regr_slope(sales, t), 0) AS b,
             regr_avgy(sales, t) - coalesce(regr_slope(sales, t), 0) * regr_avgx(sales, t) AS a
      FROM p GROUP BY store_nbr, family)
SELECT p.store_nbr, p.family, p.date, p.sales - (f.a + f.b * p.t) AS residual
FROM p JOIN f ON p.store_nbr = f.store_nbr AND p.family = f.family
"""

ORIGIN_SPLIT_SQL = f"""
WITH {PANEL_CTES}, t AS (SELECT store_nbr, family, date, {target_sql()} FROM panel)
SELECT store_nbr, family, date, CASE WHEN date < DATE '2023-01-01' THEN 'train' ELSE 'test' END AS split
FROM t WHERE {' AND '.join(f'multi_step_{h} IS NOT NULL' for h in range(1, 8))}
"""

EXPANDING_TIME_FOLDS_SQL = f"""
WITH {PANEL_CTES}, t AS (SELECT store_nbr, family, date, {target_sql()} FROM panel),
d AS (SELECT DISTINCT date FROM t WHERE date < DATE '2023-01-01'
        AND {' AND '.join(f'multi_step_{h} IS NOT NULL' for h in range(1, 8))}),
r AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS pos, count(*) OVER () AS n FROM d),
f AS (SELECT unnest(range(10)) AS fold),
x AS (SELECT fold, date, pos, n - (10 - fold) * (n // 11) AS start, n // 11 AS s FROM r, f)
SELECT CAST(fold AS INTEGER) AS fold, date,
       CASE WHEN pos >= start AND pos < start + s THEN 'validate' ELSE 'train' END AS role
FROM x WHERE s > 0 AND pos < start + s
"""
