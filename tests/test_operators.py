"""Hand-computed cases for the offsets, null rules and calendar edges of the operators."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_columns, fourier_columns, iso_week_year
from panelcast.operators.baselines import seasonal_average, seasonal_lag, seasonal_naive
from panelcast.operators.evaluate import expanding_folds
from panelcast.operators.preprocess import exact_medians, approx_medians, one_hot, vocabularies
from panelcast.operators.quality import series_balance
from panelcast.operators.repair import backward_fill, densify, fill_gaps, forward_fill, latest_rows, merge_latest, partitioned_by_series
from panelcast.operators.windows import add_lags, add_targets
from panelcast.session import job_folder
from panelcast.sources import MonthlySnapshots
from panelcast.spec import PanelSpec

D = dt.date
SPEC = PanelSpec(keys=("k",), time="t", target="y")


def test_densify_fills_each_series_own_span(spark):
    df = spark.createDataFrame([("a", D(2021, 1, 1), 1.0), ("a", D(2021, 1, 4), None), ("b", D(2021, 1, 3), 5.0)],
                               "k string, t date, y double")
    rows = sorted(densify(df, SPEC).collect())
    assert [(r.k, r.t.day, r.y, r.inserted) for r in rows] == [
        ("a", 1, 1.0, False), ("a", 2, None, True), ("a", 3, None, True), ("a", 4, None, False),
        ("b", 3, 5.0, False)]
    filled = sorted(fill_gaps(df, SPEC, {"y": 0.0}).collect())
    # a delivered null stays null; only inserted days get the constant
    assert [r.y for r in filled] == [1.0, 0.0, 0.0, None, 5.0]


def test_gap_filling_is_idempotent(spark):
    df = spark.createDataFrame([("a", D(2021, 1, 1), 1.0), ("a", D(2021, 1, 5), 2.0)], "k string, t date, y double")
    once = fill_gaps(df, SPEC, {"y": 0.0})
    assert sorted(fill_gaps(once, SPEC, {"y": 0.0}).collect()) == sorted(once.collect())


def test_forward_and_backward_fill(spark):
    df = spark.createDataFrame([("a", D(2021, 1, d), v) for d, v in [(1, None), (2, 3.0), (3, None), (4, 5.0), (5, None)]],
                               "k string, t date, y double")
    out = sorted(backward_fill(forward_fill(df, SPEC, ["y"]), SPEC, ["y"]).collect())
    assert [r.y for r in out] == [3.0, 3.0, 3.0, 5.0, 5.0]


def test_latest_rows_prefers_latest_load_then_larger_id(spark):
    ts = dt.datetime
    df = spark.createDataFrame([
        (1, "a", D(2021, 1, 1), 1.0, ts(2021, 1, 2)),
        (2, "a", D(2021, 1, 1), 2.0, ts(2021, 1, 3)),
        (3, "a", D(2021, 1, 1), 3.0, ts(2021, 1, 3)),
        (3, "a", D(2021, 1, 1), 3.0, ts(2021, 1, 3)),  # exact repeat
    ], "id long, k string, t date, y double, loaded_at timestamp_ntz")
    out = latest_rows(df, ["k", "t"]).collect()
    assert len(out) == 1 and out[0].id == 3 and out[0].y == 3.0


def test_merge_is_idempotent_and_order_free(spark):
    ts = dt.datetime
    schema = "id long, k string, t date, y double, loaded_at timestamp_ntz"
    old = spark.createDataFrame([(1, "a", D(2021, 1, 1), 1.0, ts(2021, 1, 2))], schema)
    batch = spark.createDataFrame([(2, "a", D(2021, 1, 1), 9.0, ts(2021, 2, 1)),
                                   (5, "b", D(2021, 1, 1), 4.0, ts(2021, 2, 1))], schema)
    once = merge_latest(old, batch, ["k", "t"])
    twice = merge_latest(once, batch, ["k", "t"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted((r.k, r.y) for r in once.collect()) == [("a", 9.0), ("b", 4.0)]


def test_lags_and_targets_offsets(spark):
    df = spark.createDataFrame([("a", D(2021, 1, d), float(d)) for d in range(1, 6)], "k string, t date, y double")
    lagged = sorted(add_lags(df, SPEC, "y", 2).collect())
    assert [(r.y_lag_1, r.y_lag_2) for r in lagged] == [(None, None), (1.0, None), (2.0, 1.0), (3.0, 2.0), (4.0, 3.0)]
    targets = sorted(add_targets(df, SPEC, steps=3).collect())
    # step 1 is the origin day itself; origins without all targets are dropped
    assert [(r.t.day, r.multi_step_1, r.multi_step_3) for r in targets] == [(1, 1.0, 3.0), (2, 2.0, 4.0), (3, 3.0, 5.0)]


def test_future_values_never_change_earlier_features(spark):
    rows = [("a", D(2021, 1, d), float(d * d)) for d in range(1, 9)]
    df = spark.createDataFrame(rows, "k string, t date, y double")
    changed = spark.createDataFrame(rows[:5] + [(k, t, y + 100) for k, t, y in rows[5:]], "k string, t date, y double")
    a = {r.t: r for r in add_lags(df, SPEC, "y", 3).collect()}
    b = {r.t: r for r in add_lags(changed, SPEC, "y", 3).collect()}
    for t in sorted(a)[:6]:
        assert a[t].y_lag_1 == b[t].y_lag_1 and a[t].y_lag_3 == b[t].y_lag_3


def test_seasonal_lags_stay_within_the_available_lags():
    assert [seasonal_lag(h, 7) for h in range(1, 8)] == [7, 6, 5, 4, 3, 2, 1]
    assert [seasonal_lag(h, 7) for h in range(8, 11)] == [7, 6, 5]
    assert [seasonal_lag(1, 7, c) for c in range(1, 5)] == [7, 14, 21, 28]


def test_seasonal_average_is_null_when_a_week_is_missing(spark):
    lags = {f"sales_lag_{i}": float(i) for i in range(1, 29)}
    lags["sales_lag_14"] = None
    schema = ", ".join(f"sales_lag_{i} double" for i in range(1, 29))
    df = spark.createDataFrame([tuple(lags[f"sales_lag_{i}"] for i in range(1, 29))], schema)
    row = df.select(*[c.alias(n) for n, c in seasonal_average(2).items()],
                    *[c.alias("naive_" + n) for n, c in seasonal_naive(2).items()]).first()
    assert row.pred_1 is None and row.pred_2 == pytest.approx((6 + 13 + 20 + 27) / 4)
    assert row.naive_pred_1 == 7.0 and row.naive_pred_2 == 6.0


def test_calendar_edges(spark):
    df = spark.createDataFrame([(D(2021, 1, 3),), (D(2020, 12, 31),), (D(2024, 2, 29),), (D(2023, 6, 15),)], "t date")
    out = {r.t: r for r in df.select("t", iso_week_year("t").alias("iso_year"),
                                      *[c.alias(n) for n, c in calendar_columns("t").items()]).collect()}
    sunday = out[D(2021, 1, 3)]
    assert sunday.dayofweek == 6 and sunday.weekend and sunday.weekofyear == 53 and sunday.iso_year == 2020
    assert out[D(2020, 12, 31)].payday and out[D(2024, 2, 29)].payday and out[D(2023, 6, 15)].payday
    assert not out[D(2023, 6, 15)].weekend


def test_fourier_terms_follow_the_position_in_the_year(spark):
    df = spark.createDataFrame([(D(2024, 7, 1),)], "t date")
    row = df.select(*[c.alias(n) for n, c in fourier_columns("t", 2).items()]).first()
    u = (183 - 1) / 366
    assert row.sin_1 == pytest.approx(np.sin(2 * np.pi * u)) and row.cos_2 == pytest.approx(np.cos(4 * np.pi * u))


def test_exact_and_approximate_medians(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    exact = exact_medians(df, [("x", F.col("x"))]).first()
    assert exact.median == 2.5
    approx = approx_medians(df, [("x", F.col("x"))]).first()
    assert approx.median in (2.0, 3.0)


def test_exact_median_of_many_values(spark):
    values = np.random.default_rng(3).normal(size=5001)
    df = spark.createDataFrame([(float(v), int(i % 3)) for i, v in enumerate(values)], "x double, g int")
    got = {r.g: r.median for r in exact_medians(df, [("x", F.col("x"))], by=["g"]).collect()}
    for g in range(3):
        assert got[g] == pytest.approx(float(np.median(values[np.arange(len(values)) % 3 == g])))


def test_one_hot_zeroes_unseen_values(spark):
    train = spark.createDataFrame([("b",), (None,), ("a",)], "c string")
    vocab = vocabularies(train, ["c"])
    assert vocab["c"] == [None, "a", "b"]
    test = spark.createDataFrame([("z",), ("a",)], "c string")
    rows = test.select(F.array(*[e for _, e in one_hot(["c"], vocab)]).alias("v")).collect()
    assert rows[0].v == [0.0, 0.0, 0.0] and rows[1].v == [0.0, 1.0, 0.0]


def test_balance_check_reports_without_raising(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2), ("b", 3), ("b", 4)], "k string, i int")
    r = series_balance(df, ["k"]).first()
    assert (r.series, r.min_rows, r.max_rows, r.balanced) == (2, 3, 4, False)
    empty = series_balance(df.where("false"), ["k"]).first()
    assert empty.series == 0 and empty.balanced is None


def test_folds_respect_time(spark):
    dates = spark.createDataFrame([(D(2021, 1, 1) + dt.timedelta(days=i),) for i in range(22)], "date date")
    folds = expanding_folds(dates, "date", n_splits=10).collect()
    for f in range(10):
        train = [r.date for r in folds if r.fold == f and r.role == "train"]
        valid = [r.date for r in folds if r.fold == f and r.role == "validate"]
        assert len(valid) == 2 and max(train) < min(valid)


def test_bracketed_medians_with_ties_and_many_values(spark):
    from panelcast.operators.preprocess import medians
    rng = np.random.default_rng(11)
    a = np.round(rng.normal(100, 30, size=4000), 1)
    b = np.where(rng.random(4000) < 0.7, 0.0, rng.normal(5, 1, size=4000))  # mostly tied zeros
    c = rng.integers(0, 5, size=4000).astype(float)
    rows = [(float(x), float(y), float(z)) for x, y, z in zip(a, b, c)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(4)
    feats = [(n, F.col(n)) for n in "abc"]
    got = medians(df, feats, exact=True)
    for n, ref in zip("abc", (a, b, c)):
        assert got[n] == pytest.approx(float(np.median(ref)))


def test_larger_tables_get_more_partitions_by_series(spark):
    df = spark.range(1000).select((F.col("id") % 100).alias("k"), F.lit(D(2021, 1, 1)).alias("t"), F.lit(1.0).alias("y"))
    parts = partitioned_by_series(df, SPEC, rows_a_task=10)
    assert parts.rdd.getNumPartitions() == 100
    placed = parts.select("k", F.spark_partition_id().alias("p")).distinct()
    assert placed.count() == 100  # no series is split


def test_partitions_by_series_are_not_joined_by_their_size(spark):
    df = spark.range(1000).select((F.col("id") % 100).alias("k"), F.lit(D(2021, 1, 1)).alias("t"), F.lit(1.0).alias("y"))
    parts = partitioned_by_series(df, SPEC, rows_a_task=500)
    assert parts.select(F.spark_partition_id()).distinct().count() == 2


def test_monthly_snapshots_write_only_the_months_they_replace(spark):
    table = MonthlySnapshots(spark, job_folder(spark, "monthly"))
    rows = lambda *found: spark.createDataFrame(found, "date date, y int")
    assert table.read() is None
    table.write(rows((D(2021, 1, 1), 1), (D(2021, 2, 1), 2)))
    table.write(rows((D(2021, 2, 1), 3)))
    assert sorted(tuple(r) for r in table.read().collect()) == [(D(2021, 1, 1), 1), (D(2021, 2, 1), 3)]
    assert sorted(tuple(r) for r in table.read(before=1).collect()) == [(D(2021, 1, 1), 1), (D(2021, 2, 1), 2)]
    assert [tuple(r) for r in table.read(months=["2021-02", "2021-03"]).collect()] == [(D(2021, 2, 1), 3)]
    newest = max(path for _, path in table._committed())
    assert spark.read.parquet(newest).select("y").collect() == [(3,)]
