"""Window operators over each series in time order.

All lags, leads and positions of one table are computed in a single ``select`` over one
window specification, so Spark plans a single ``Window`` node on the series partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.spec import PanelSpec, SALES


def lag_columns(spec: PanelSpec, col: str, lags: int = 28, lead_time: int = 1) -> dict[str, Column]:
    """``{col}_lag_i = x[t - i]`` for i in [lead_time, lead_time + lags)."""
    w = spec.window()
    return {f"{col}_lag_{i}": F.lag(F.col(col), i).over(w) for i in range(lead_time, lead_time + lags)}


def lag_array(spec: PanelSpec, col: str, lags: int = 28, lead_time: int = 1) -> Column:
    """The same lags as one array column, position i - lead_time holding lag i."""
    return F.array(*lag_columns(spec, col, lags, lead_time).values())


def add_lag_arrays(df: DataFrame, cols: dict[str, str], spec: PanelSpec = SALES, weeks: int = 4) -> DataFrame:
    """For each column in ``cols`` an array of its previous ``7 * weeks`` values, latest first, under
    the name it is mapped to.

    A row takes the arrays of one week from itself and from the rows 7, 14, ... before it, which
    needs a window function for each week and weekday instead of one for each lag and column.
    """
    w = spec.window()
    week = F.struct(*[F.array(*[F.lag(c, i).over(w) for i in range(1, 8)]).alias(c) for c in cols])
    weeks_before = {f"_week_{k}": F.lag("_week_0", 7 * k).over(w) for k in range(1, weeks)}
    found = df.withColumn("_week_0", week).withColumns(weeks_before)

    def joined(c: str) -> Column:
        missing = F.array(*[F.lit(None).cast(df.schema[c].dataType)] * 7)
        return F.concat(*[F.coalesce(F.col(name)[c], missing) for name in ("_week_0", *weeks_before)])

    return found.select(*df.columns, *[joined(c).alias(name) for c, name in cols.items()])


def target_columns(spec: PanelSpec, steps: int = 7, lead_time: int = 0, col: str | None = None) -> dict[str, Column]:
    """``multi_step_{i+1} = y[t + i]`` for i in [lead_time, lead_time + steps)."""
    w = spec.window()
    col = col or spec.target
    return {f"multi_step_{i + 1}": F.lead(F.col(col), i).over(w) for i in range(lead_time, lead_time + steps)}


def future_columns(spec: PanelSpec, col: str, steps: int = 7, lead_time: int = 0) -> dict[str, Column]:
    """``forward_looking_{col}_step_{i+1} = x[t + i]``: known future covariates."""
    w = spec.window()
    return {f"forward_looking_{col}_step_{i + 1}": F.lead(F.col(col), i).over(w)
            for i in range(lead_time, lead_time + steps)}


def add_lags(df: DataFrame, spec: PanelSpec, col: str, lags: int = 28, lead_time: int = 1) -> DataFrame:
    """Lagged copies of ``col``; warm-up rows stay, with null lags."""
    return df.select("*", *[c.alias(n) for n, c in lag_columns(spec, col, lags, lead_time).items()])


def add_targets(df: DataFrame, spec: PanelSpec = SALES, steps: int = 7, lead_time: int = 0,
                keep_incomplete: bool = False) -> DataFrame:
    """Multi-step targets; origins with any null target are dropped unless ``keep_incomplete``."""
    cols = target_columns(spec, steps, lead_time)
    out = df.select("*", *[c.alias(n) for n, c in cols.items()])
    return out if keep_incomplete else out.dropna(subset=list(cols))


def add_future_covariates(df: DataFrame, spec: PanelSpec, col: str, steps: int = 7,
                          lead_time: int = 0) -> DataFrame:
    """Future values of a covariate; trailing rows keep their nulls."""
    return df.select("*", *[c.alias(n) for n, c in future_columns(spec, col, steps, lead_time).items()])


def trend_column(spec: PanelSpec) -> Column:
    """Zero-based position of the row in its series."""
    return (F.row_number().over(spec.window()) - 1).cast("int")


def add_trend(df: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    return df.select("*", trend_column(spec).alias("trend"))


def moving_trend(df: DataFrame, spec: PanelSpec = SALES, col: str | None = None,
                 window: int = 365, min_periods: int = 183) -> DataFrame:
    """Centred moving average over ``window`` rows, null below ``min_periods`` non-null values."""
    col = col or spec.target
    half = window // 2
    w = spec.window().rowsBetween(-half, window - 1 - half)
    return df.select("*", F.when(F.count(F.col(col)).over(w) >= min_periods,
                                 F.avg(F.col(col)).over(w)).alias("trend"))
