"""Exact medians and constant features on values that approximate or rounded methods miss."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from panelcast.operators.preprocess import medians, moments


def test_medians_match_python_on_ties_signs_and_gaps(spark):
    draw = random.Random(4)
    columns = {
        "half_zeros": [0.0] * 499 + [draw.uniform(1, 9) for _ in range(501)],
        "signs": [draw.uniform(-1e6, 1e6) for _ in range(999)] + [None],
        "equal": [71.37] * 1000,
        "mostly_missing": [None] * 998 + [-0.0, 5.0],
        "missing": [None] * 1000,
    }
    rows = list(zip(*columns.values()))
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(5)
    found = medians(df, [(c, F.col(c)) for c in columns])
    for name, values in columns.items():
        present = [v for v in values if v is not None]
        assert found[name] == (statistics.median(present) if present else None), name


def test_constant_feature_has_no_spread(spark):
    df = spark.range(3000).select(F.lit(71.37).alias("x"))
    assert moments(df, [("x", F.col("x"))]) == {"x": (71.37, 0.0)}


def test_constant_series_has_no_partial_autocorrelation(spark):
    from panelcast.operators.diagnostics import pacf
    from panelcast.spec import PanelSpec

    df = spark.range(300).select(F.lit(1).alias("store_nbr"), F.lit("A").alias("family"),
                                 F.expr("date_add(date'2021-01-01', int(id))").alias("date"), F.lit(71.37).alias("sales"))
    rows = pacf(df, PanelSpec(), "sales", 3).collect()
    assert len(rows) == 3 and all(r["pacf"] is None for r in rows)


def test_medians_of_short_decimals_need_two_passes(spark, monkeypatch):
    """Two passes tell such values apart; more would read a large table for nothing."""
    from panelcast.operators import preprocess

    passes, counter = [], preprocess._bit_counter
    monkeypatch.setattr(preprocess, "_bit_counter", lambda *args: passes.append(1) or counter(*args))
    df = spark.range(1001).select((F.col("id") / 8 - 20).alias("x"))
    assert preprocess.medians(df, [("x", F.col("x"))]) == {"x": 42.5} and len(passes) <= 2


def test_lag_arrays_hold_each_earlier_value(spark):
    from panelcast.operators.windows import add_lag_arrays

    values = [None if i % 9 == 4 else float(i) for i in range(40)]
    df = spark.createDataFrame([(s, "A", i, v) for s in (1, 2) for i, v in enumerate(values[:40 if s == 1 else 5])],
                               "store_nbr int, family string, date int, sales double")
    for r in add_lag_arrays(df, {"sales": "lags"}).collect():
        assert r["lags"] == [values[r["date"] - i] if i <= r["date"] else None for i in range(1, 29)]


def test_moments_count_missing_values_as_their_fill(spark):
    """Statistics of filled features come from the stored rows, without a filled copy of them."""
    from panelcast.operators.preprocess import moments, ranges

    df = spark.createDataFrame([(1.0, None), (None, None), (5.0, 2.0)], "a double, b double")
    features = [("a", F.col("a")), ("b", F.col("b"))]
    assert moments(df, features, fill={"a": 3.0})["a"] == (3.0, (8 / 3) ** 0.5)
    assert ranges(df, features, fill={"a": 9.0, "b": None}) == {"a": (1.0, 9.0), "b": (2.0, 2.0)}
