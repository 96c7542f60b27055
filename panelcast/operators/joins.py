"""Joins of the panel with dimensions, covariates and event calendars.

No side is marked for broadcast: Spark broadcasts the sides whose size in bytes is below
``spark.sql.autoBroadcastJoinThreshold``, and corrects its choice by the real sizes at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_static(df: DataFrame, dim: DataFrame, on, rename: dict | None = None) -> DataFrame:
    """Add the attributes of a dimension with one row per key (left join)."""
    if rename:
        dim = dim.withColumnsRenamed(rename)
    return df.join(dim, on, "left")


def join_covariate(df: DataFrame, cov: DataFrame, on) -> DataFrame:
    """Add a covariate keyed by (time, some keys); unmatched rows stay null."""
    return df.join(cov, on, "left")


def join_events(df: DataFrame, calendar: DataFrame, left_on, right_on, cols) -> DataFrame:
    """Add event columns where every ``left_on`` equals its ``right_on`` exactly.

    The calendar must be unique on ``right_on`` so no panel row is repeated.
    """
    right = calendar.select(*[F.col(r).alias(f"_ev_{i}") for i, r in enumerate(right_on)], *cols)
    cond = None
    for i, l in enumerate(left_on):
        c = df[l] == right[f"_ev_{i}"]
        cond = c if cond is None else cond & c
    out = df.join(right, cond, "left")
    return out.drop(*[f"_ev_{i}" for i in range(len(right_on))])
