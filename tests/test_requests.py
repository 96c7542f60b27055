"""Jobs around learned forecasts: the ridge search, forecast requests, users' functions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from panelcast.plans import panel
from panelcast.plans.features import supervised_table

SERIES = ["store_nbr", "family"]


def unchanged(df):
    return df


def test_functions_see_whole_series(spark, small_dir):
    grid = panel.densify_sales(spark, small_dir)
    same = panel.per_series_function(spark, small_dir, lambda rows: rows, grid.schema.simpleString()[7:-1])
    assert same.exceptAll(grid).isEmpty() and grid.exceptAll(same).isEmpty()
    filled = panel.per_series_function(spark, small_dir).toPandas()
    before = grid.toPandas()
    expected = before.assign(sales=before["sales"].fillna(before.groupby(SERIES)["sales"].transform("median")))
    order = [*SERIES, "date"]
    assert np.allclose(filled.sort_values(order)["sales"], expected.sort_values(order)["sales"], equal_nan=True)
