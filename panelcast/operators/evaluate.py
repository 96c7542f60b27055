"""Splits, folds and error measures of multi-step forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.spec import PanelSpec, SALES


def targets(horizon: int = 7) -> list[str]:
    return [f"multi_step_{h}" for h in range(1, horizon + 1)]


def preds(horizon: int = 7) -> list[str]:
    return [f"pred_{h}" for h in range(1, horizon + 1)]


def abs_error_sum(horizon: int = 7, target_fmt="multi_step_{}", pred_fmt="pred_{}") -> Column:
    """Sum over steps of |target_h - pred_h| for one row."""
    terms = [F.abs(F.col(target_fmt.format(h)) - F.col(pred_fmt.format(h))) for h in range(1, horizon + 1)]
    return sum(terms[1:], terms[0])


def mae(df: DataFrame, horizon: int = 7, by=(), target_fmt="multi_step_{}", pred_fmt="pred_{}") -> DataFrame:
    """Mean absolute error over rows and steps, every row and step weighted equally.

    Returns ``origins`` and ``mae`` per group of ``by``; mae is null with no rows.
    """
    agg = [F.count(F.lit(1)).alias("origins"),
           (F.sum(abs_error_sum(horizon, target_fmt, pred_fmt)) / (F.count(F.lit(1)) * horizon)).alias("mae")]
    return df.groupBy(*by).agg(*agg)


def split_label(time: str, cutoff) -> Column:
    """'train' before ``cutoff``, 'test' on or after it."""
    return F.when(F.col(time) < F.lit(as_date(cutoff)), "train").otherwise("test")


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def split_origins(df: DataFrame, spec: PanelSpec = SALES, cutoff="2023-01-01", purge: bool = False,
                  horizon: int = 7) -> DataFrame:
    """Label origins 'train' or 'test' at ``cutoff``; with ``purge`` drop training origins whose
    last target date reaches the cutoff."""
    cut = as_date(cutoff)
    out = df.withColumn("split", split_label(spec.time, cut))
    if purge:
        out = out.where((F.col("split") == "test") | (F.date_add(F.col(spec.time), horizon - 1) < F.lit(cut)))
    return out


def expanding_folds(dates: DataFrame, time: str = "date", n_splits: int = 10, gap: int = 0) -> DataFrame:
    """Time-ordered folds over distinct dates: fold i validates on the s dates from position
    n - (K - i)·s and trains on positions below that start minus ``gap``, s = n // (K + 1).

    ``dates`` holds one row per distinct date; the position is a dense rank over that small,
    calendar-bounded table.
    """
    ranked = dates.select(F.col(time).alias("date")).distinct() \
                  .withColumn("pos", F.row_number().over(Window.orderBy("date")) - 1)
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    ranked = ranked.withColumn("n", n).withColumn("s", F.floor(F.col("n") / (n_splits + 1)))
    folds = ranked.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))).alias("fold"))
    start = F.col("n") - (F.lit(n_splits) - F.col("fold")) * F.col("s")
    role = (F.when((F.col("pos") >= start) & (F.col("pos") < start + F.col("s")), "validate")
             .when(F.col("pos") < start - gap, "train"))
    return folds.select(F.col("fold").cast("int"), "date", role.alias("role")) \
                .where(F.col("role").isNotNull() & (F.col("s") > 0))


def long_forecast(df: DataFrame, keys, origin: str = "date", horizon: int = 7,
                  method: str | Column | None = None) -> DataFrame:
    """One row per origin and step: target date, actual and prediction."""
    steps = F.array(*[F.struct(F.lit(h).alias("step"), F.col(f"multi_step_{h}").alias("actual"),
                               F.col(f"pred_{h}").alias("prediction")) for h in range(1, horizon + 1)])
    method_col = [] if method is None else [(F.lit(method) if isinstance(method, str) else method).alias("method")]
    method_name = [] if method is None else ["method"]
    out = df.select(*method_col, *keys, F.col(origin).alias("origin"), F.inline(steps))
    return out.select(*method_name, *keys, "origin", F.col("step").cast("int"),
                      F.date_add("origin", F.col("step") - 1).alias("target_date"),
                      F.col("actual").cast("double"), F.col("prediction").cast("double"))


def every_nth_origin(df: DataFrame, by, origin: str = "origin", every: int = 1) -> DataFrame:
    """Keep origins numbered 0, every, 2·every, ... within each group of ``by``, in date order."""
    if every <= 1:
        return df
    numbered = df.select(*by, origin).distinct() \
                 .withColumn("_n", F.row_number().over(Window.partitionBy(*by).orderBy(origin)) - 1) \
                 .where(F.col("_n") % every == 0).drop("_n")
    return df.join(numbered, [*by, origin], "left_semi")
