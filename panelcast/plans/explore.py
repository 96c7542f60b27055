"""Exploration jobs: spectra, partial autocorrelation and the exploration report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.diagnostics import detrend, pacf, periodogram
from panelcast.operators.evaluate import as_date
from panelcast.plans.common import load_panel
from panelcast.plans.panel import cross_series_mean
from panelcast.spec import PanelSpec, SALES

MEAN_SERIES = PanelSpec(keys=(), time="date", target="mean_sales")


def sales_periodogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power spectrum of every sales series in cycles per year."""
    panel = load_panel(spark, data_dir).select("store_nbr", "family", "date", "sales")
    return periodogram(panel, SALES, "sales")


def partial_autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 28) -> DataFrame:
    """Partial autocorrelation of each sales series at lags 1..28 with its 95% band."""
    panel = load_panel(spark, data_dir).select("store_nbr", "family", "date", "sales")
    return pacf(panel, SALES, "sales", max_lag)


def final_year_mean_series(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Daily mean sales over all series from ``start`` (default January 1 of the panel's last
    year) to ``end`` (default the panel's last day); days without a mean are left out.

    The daily table has one row per day, so its bounds come from a window over it.
    """
    daily = cross_series_mean(load_panel(spark, data_dir)).select("date", "mean_sales")
    last = F.max("date").over(Window.partitionBy(F.lit(1)))
    lo = F.lit(as_date(start)) if start is not None else F.make_date(F.year(last), F.lit(1), F.lit(1))
    hi = F.lit(as_date(end)) if end is not None else last
    return daily.where(F.col("date").between(lo, hi) & F.col("mean_sales").isNotNull()) \
        if start is not None and end is not None else \
        daily.select("*", lo.alias("_lo"), hi.alias("_hi")) \
             .where((F.col("date") >= F.col("_lo")) & (F.col("date") <= F.col("_hi"))
                    & F.col("mean_sales").isNotNull()).drop("_lo", "_hi")


def mean_series_periodogram(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Power spectrum of the final year's daily mean sales."""
    series = final_year_mean_series(spark, data_dir, start, end)
    return periodogram(series, MEAN_SERIES, "mean_sales")


def mean_series_pacf(spark: SparkSession, data_dir: str, start=None, end=None, max_lag: int = 28) -> DataFrame:
    """Partial autocorrelation at lags 1..28 of the final year's daily mean sales."""
    series = final_year_mean_series(spark, data_dir, start, end)
    return pacf(series, MEAN_SERIES, "mean_sales", max_lag)


def _series_summary(panel: DataFrame, spec: PanelSpec, col: str) -> DataFrame:
    keys = list(spec.keys)
    spectrum = periodogram(panel, spec, col)
    weekly = F.abs(F.col("frequency") - 52.1775) <= 0.75
    annual = F.abs(F.col("frequency") - 1.0) <= 0.5
    spec_summary = spectrum.where(F.col("k") > 0).groupBy(*keys).agg(
        F.max_by("frequency", "power").alias("peak_frequency"),
        F.try_divide(F.sum(F.when(weekly, F.col("power")).otherwise(0.0)), F.sum("power")).alias("weekly_power_share"),
        F.try_divide(F.sum(F.when(annual, F.col("power")).otherwise(0.0)), F.sum("power")).alias("annual_power_share"))
    partial = pacf(panel, spec, col).groupBy(*keys).agg(
        F.max(F.when(F.col("lag") == 1, F.col("pacf"))).alias("pacf_1"),
        F.max(F.when(F.col("lag") == 7, F.col("pacf"))).alias("pacf_7"),
        F.count(F.when(F.abs(F.col("pacf")) > F.col("band"), 1)).alias("significant_lags"))
    t = (F.row_number().over(spec.window()) - 1).cast("double")
    base = panel.withColumn("_t", t).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"), F.min(spec.time).alias("first_date"), F.max(spec.time).alias("last_date"),
        F.avg(col).alias("mean_value"), (F.regr_slope(col, "_t") * 365.0).alias("slope_per_year"))
    out = base.join(spec_summary, keys, "left").join(partial, keys, "left") if keys else \
        base.withColumn("_one", F.lit(1)).join(spec_summary.withColumn("_one", F.lit(1)), "_one", "left") \
            .join(partial.withColumn("_one", F.lit(1)), "_one", "left").drop("_one")
    return out


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole exploration job as one table: for every sales series and for the final year's
    daily mean series, the span, mean level, linear trend per year, the spectral peak and the
    shares of power near the weekly and annual frequencies, and the partial autocorrelation
    at lags 1 and 7 with the number of lags outside the 95% band."""
    panel = load_panel(spark, data_dir).select("store_nbr", "family", "date", "sales")
    per_series = _series_summary(panel, SALES, "sales").select(F.lit("series").alias("scope"), "*")
    mean = final_year_mean_series(spark, data_dir)
    mean_summary = _series_summary(mean, MEAN_SERIES, "mean_sales").select(
        F.lit("daily_mean").alias("scope"), F.lit(None).cast("bigint").alias("store_nbr"),
        F.lit(None).cast("string").alias("family"), "*")
    return per_series.unionByName(mean_summary)


def _detrended_mean_series(spark, data_dir):
    return detrend(final_year_mean_series(spark, data_dir), MEAN_SERIES, "mean_sales")
