"""Validation and profiling aggregates of raw tables.

Each check is one aggregation per table with partial (map-side) aggregation; the results
are small long tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.spec import PanelSpec


def null_profile(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, nulls, fraction); NaN counts as null in double columns."""
    def is_missing(field):
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(is_missing(f)).alias(f"n{i}")
                                                 for i, f in enumerate(df.schema.fields)]
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                        for i, f in enumerate(df.schema.fields)])
    long = wide.select("_rows", F.inline(entries))
    return long.select(F.lit(name).alias("table_name"), "column_name", F.col("nulls").cast("long"),
                       F.try_divide(F.col("nulls"), F.col("_rows")).cast("double").alias("fraction"))


def duplicate_count(name: str, df: DataFrame, subset) -> DataFrame:
    """Rows beyond the first within groups of equal ``subset`` values (nulls equal)."""
    cols = list(df.columns) if subset in ("*", None) else list(subset)
    label = "*" if subset in ("*", None) else ",".join(cols)
    groups = df.groupBy(*cols).count()
    return groups.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("extra_rows")) \
                 .select(F.lit(name).alias("table_name"), F.lit(label).alias("subset"), "extra_rows")


def table_summary(name: str, df: DataFrame, time: str | None) -> DataFrame:
    """Row count, column count and first and last date of one table."""
    first = F.min(time) if time else F.lit(None).cast("date")
    last = F.max(time) if time else F.lit(None).cast("date")
    return df.agg(F.count(F.lit(1)).alias("row_count"), first.alias("first_date"), last.alias("last_date")) \
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(df.columns)).cast("int").alias("column_count"), "first_date", "last_date")


def key_coverage(name: str, df: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Distinct non-null keys of ``df``, how many are unknown to ``master`` and how many
    master keys it misses."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_in_t", F.lit(True))
    known = master.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_in_m", F.lit(True))
    both = keys.join(known, key, "full")
    return both.agg(F.count_if(F.col("_in_t").isNotNull()).alias("stores"),
                    F.count_if(F.col("_in_t").isNotNull() & F.col("_in_m").isNull()).alias("unknown_stores"),
                    F.count_if(F.col("_in_m").isNotNull() & F.col("_in_t").isNull()).alias("missing_stores")) \
               .select(F.lit(name).alias("table_name"), *[F.col(c).cast("long") for c in
                                                           ["stores", "unknown_stores", "missing_stores"]])


def approx_distinct(df: DataFrame, cols, rsd: float = 0.005, exact_below: int = 1000) -> DataFrame:
    """Estimated distinct count of non-null ``cols`` tuples, exact when small.

    HyperLogLog++ gives the estimate in one pass; when it is below ``exact_below`` the exact
    count is taken instead, which is cheap because so few distinct values exist.
    """
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    rows = df.where(present)
    value = F.struct(*cols) if len(cols) > 1 else F.col(cols[0])
    estimate = rows.agg(F.approx_count_distinct(value, rsd).alias("n")).first()["n"]
    if estimate < exact_below:
        return rows.select(*cols).distinct().agg(F.count(F.lit(1)).alias("n"))
    return rows.agg(F.approx_count_distinct(value, rsd).alias("n"))


def gap_histogram(name: str, df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Day gaps between consecutive rows of each series, counted by gap length."""
    gap = F.datediff(F.col(spec.time), F.lag(spec.time).over(spec.window()))
    gaps = df.select(gap.alias("gap_days")).where(F.col("gap_days").isNotNull())
    return gaps.groupBy("gap_days").count().select(F.lit(name).alias("table_name"),
                                                   F.col("gap_days").cast("int"),
                                                   F.col("count").cast("long").alias("occurrences"))


def series_balance(df: DataFrame, keys) -> DataFrame:
    """Number of series, fewest and most rows of a series, and whether all are equal."""
    sizes = df.groupBy(*keys).count()
    return sizes.agg(F.count(F.lit(1)).alias("series"), F.min("count").alias("min_rows"),
                     F.max("count").alias("max_rows")) \
                .select(F.col("series").cast("long"), F.col("min_rows").cast("long"),
                        F.col("max_rows").cast("long"), (F.col("min_rows") == F.col("max_rows")).alias("balanced"))


def assert_balanced(df: DataFrame, keys) -> None:
    """Raise when series have different lengths (the check the cleaning job can require)."""
    row = series_balance(df, keys).first()
    if not row["balanced"]:
        raise ValueError(f"unbalanced panel: series lengths {row['min_rows']} to {row['max_rows']}")
