"""Series diagnostics: linear detrending, power spectra and partial autocorrelation.

The regression, the lag products and the autocovariances are Spark aggregates over each
series.  Only two steps run in Python, each on Arrow batches: the FFT of one detrended
series per group (a series is bounded by its number of days) and the Durbin-Levinson
recursion over one short autocovariance array per series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.spec import PanelSpec

DAYS_PER_YEAR = 365.2425


def detrend(df: DataFrame, spec: PanelSpec, col: str, kind: str = "linear") -> DataFrame:
    """Add ``residual``: ``col`` minus its least-squares line over the row position t.

    The fit uses rows where ``col`` is present; a series with one value has slope 0.
    ``kind='constant'`` removes only the mean.
    """
    with_t = df.withColumn("_t", (F.row_number().over(spec.window()) - 1).cast("double"))
    w = spec.series() if spec.keys else None
    over = (lambda e: e.over(w)) if w is not None else (lambda e: e.over(_all()))
    if kind == "constant":
        fitted = over(F.avg(col))
    else:
        b = F.coalesce(over(F.regr_slope(col, "_t")), F.lit(0.0))
        a = over(F.regr_avgy(col, "_t")) - b * over(F.regr_avgx(col, "_t"))
        fitted = a + b * F.col("_t")
    return with_t.withColumn("residual", F.col(col) - fitted).drop("_t")


def _all():
    from pyspark.sql import Window
    return Window.partitionBy(F.lit(1))


def _spectrum(residual: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(residual)
    coef = np.fft.rfft(residual)
    k = np.arange(len(coef))
    power = np.abs(coef) ** 2 / n ** 2
    scale = np.full(len(coef), 2.0)
    scale[0] = 1.0
    if n % 2 == 0:
        scale[-1] = 1.0
    return k, k * DAYS_PER_YEAR / n, scale * power


def periodogram(df: DataFrame, spec: PanelSpec, col: str, detrend_kind: str = "linear") -> DataFrame:
    """One-sided, untapered power spectrum of each series in cycles per year.

    Series with a null value or fewer than two rows give no rows.  Powers of a series sum
    to the population variance of its detrended values.
    """
    keys = list(spec.keys)
    if {"k", "frequency", "power"} & set(keys):
        raise ValueError("series keys may not be named k, frequency or power")
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.count(col).alias("_present")) \
              .where((F.col("_n") >= 2) & (F.col("_n") == F.col("_present"))).select(*keys)
    clean = df.join(stats, keys, "left_semi") if keys else df.where(F.col(col).isNotNull())
    resid = detrend(clean.select(*keys, spec.time, col), spec, col, detrend_kind)
    key_fields = [resid.schema[k] for k in keys]
    schema = T.StructType([*key_fields, T.StructField("k", T.IntegerType()),
                           T.StructField("frequency", T.DoubleType()), T.StructField("power", T.DoubleType())])

    def one_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(spec.time)
        r = pdf["residual"].to_numpy(dtype="float64")
        if len(r) < 2:
            return pd.DataFrame({f.name: pd.Series(dtype="object") for f in schema})
        k, freq, power = _spectrum(r)
        out = pd.DataFrame({"k": k.astype("int32"), "frequency": freq, "power": power})
        for key in keys:
            out.insert(keys.index(key), key, pdf[key].iloc[0])
        return out[[f.name for f in schema]]

    if keys:
        return resid.groupBy(*keys).applyInPandas(one_series, schema)
    return resid.groupBy(F.lit(1).alias("_one")).applyInPandas(one_series, schema)


def autocovariances(df: DataFrame, spec: PanelSpec, col: str, max_lag: int = 28) -> DataFrame:
    """Per series: N and g(k) = Σ_{t≥k} (y_t - m)(y_{t-k} - m) / N for k = 0..max_lag.

    Series with a null value are skipped.
    """
    keys = list(spec.keys)
    w_all = spec.series() if keys else _all()
    constant = F.min(col).over(w_all) == F.max(col).over(w_all)  # its mean may be off by rounding
    centred = df.select(*keys, spec.time, F.when(constant, 0.0).otherwise(F.col(col) - F.avg(col).over(w_all)).alias("_d"),
                        F.count(F.lit(1)).over(w_all).alias("_n"), F.count(col).over(w_all).alias("_present"))
    centred = centred.where(F.col("_n") == F.col("_present"))
    w = spec.window()
    prods = [F.col("_d") * F.lag("_d", k).over(w) if k else F.col("_d") * F.col("_d") for k in range(max_lag + 1)]
    lagged = centred.select(*keys, "_n", *[p.alias(f"_p{k}") for k, p in enumerate(prods)])
    sums = lagged.groupBy(*keys).agg(F.first("_n").alias("n"),
                                     *[F.sum(f"_p{k}").alias(f"_g{k}") for k in range(max_lag + 1)])
    gamma = F.array(*[F.coalesce(F.col(f"_g{k}"), F.lit(0.0)) / F.col("n") for k in range(max_lag + 1)])
    return sums.select(*keys, F.col("n").cast("long"), gamma.alias("gamma"))


def durbin_levinson(gamma: np.ndarray, max_lag: int) -> list:
    """Partial autocorrelations 1..max_lag from autocovariances g(0..max_lag)."""
    if gamma[0] == 0:
        return [None] * max_lag
    out = []
    phi = np.zeros(0)
    for k in range(1, max_lag + 1):
        if k == 1:
            kk = gamma[1] / gamma[0]
            phi = np.array([kk])
        else:
            num = gamma[k] - np.dot(phi, gamma[1:k][::-1])
            den = gamma[0] - np.dot(phi, gamma[1:k])
            kk = num / den if den != 0 else np.nan
            phi = np.concatenate([phi - kk * phi[::-1], [kk]])
        out.append(float(kk))
    return out


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _pacf_udf(gammas: pd.Series, limits: pd.Series) -> pd.Series:
    return pd.Series([durbin_levinson(np.asarray(g, dtype="float64"), int(m)) for g, m in zip(gammas, limits)])


def pacf(df: DataFrame, spec: PanelSpec, col: str, max_lag: int = 28) -> DataFrame:
    """Yule-Walker partial autocorrelation at lags 1..min(max_lag, N - 1) with its 95% band.

    pacf is null for a constant series; band = 1.96 / sqrt(N).
    """
    keys = list(spec.keys)
    acov = autocovariances(df, spec, col, max_lag)
    limit = F.least(F.lit(max_lag), F.col("n") - 1)
    with_pacf = acov.where(limit >= 1).select(*keys, "n", _pacf_udf("gamma", limit).alias("_pacf"))
    out = with_pacf.select(*keys, "n", F.posexplode("_pacf").alias("_pos", "pacf"))
    return out.select(*keys, (F.col("_pos") + 1).cast("int").alias("lag"), "pacf",
                      (F.lit(1.96) / F.sqrt(F.col("n").cast("double"))).alias("band"))
