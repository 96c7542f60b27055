"""NumPy references for ridge, spectra, partial autocorrelation and mutual information."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest

from panelcast.operators.diagnostics import pacf, periodogram
from panelcast.spec import PanelSpec

SPEC = PanelSpec(keys=("k",), time="t", target="y")


def _design(spark, n=300, p=4, h=3, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p))
    y = x @ rng.normal(size=(p, h)) + rng.normal(scale=0.1, size=(n, h)) + 5.0
    rows = [([float(v) for v in x[i]], *[float(v) for v in y[i]]) for i in range(n)]
    cols = ", ".join(f"y{j} double" for j in range(h))
    return spark.createDataFrame(rows, f"features array<double>, {cols}").repartition(3), x, y


def test_periodogram_matches_fft(spark):
    t = np.arange(64)
    y = 3 * np.sin(2 * np.pi * t / 7) + 0.05 * t
    base = dt.date(2021, 1, 1)
    spec = PanelSpec(keys=("s",), time="t", target="y")
    df = spark.createDataFrame([("a", base + dt.timedelta(days=int(i)), float(v)) for i, v in enumerate(y)],
                               "s string, t date, y double")
    got = periodogram(df, spec, "y").collect()
    power = np.array([p for _, p in sorted((r.k, r.power) for r in got)])
    r = y - np.polyval(np.polyfit(t, y, 1), t)
    f = np.abs(np.fft.rfft(r)) ** 2 / len(r) ** 2
    f[1:-1] *= 2
    assert np.allclose(power, f, atol=1e-9)
    assert power.sum() == pytest.approx(r.var())
    assert len(got) == len(f)


def test_pacf_matches_yule_walker(spark):
    rng = np.random.default_rng(0)
    e = rng.normal(size=400)
    y = np.zeros(400)
    for i in range(2, 400):
        y[i] = 0.6 * y[i - 1] - 0.3 * y[i - 2] + e[i]
    base = dt.date(2021, 1, 1)
    df = spark.createDataFrame([("a", base + dt.timedelta(days=i), float(v)) for i, v in enumerate(y)],
                               "k string, t date, y double")
    got = {r.lag: (r.pacf, r.band) for r in pacf(df, SPEC, "y", 5).collect()}
    d = y - y.mean()
    gamma = np.array([np.sum(d[k:] * d[:len(d) - k]) / len(d) for k in range(6)])
    for k in range(1, 6):
        toeplitz = np.array([[gamma[abs(i - j)] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(toeplitz, gamma[1:k + 1])
        assert got[k][0] == pytest.approx(phi[-1], abs=1e-9)
    assert got[2][0] == pytest.approx(-0.3, abs=0.1)
    assert got[1][1] == pytest.approx(1.96 / np.sqrt(400))
