"""Series repair: resolving deliveries, daily grids, gap filling and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.scalar import nan_to_null
from panelcast.spec import PanelSpec, SALES


def latest_rows(df: DataFrame, key: list[str], order=("loaded_at", "id")) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values.

    A single aggregation of ``max(struct(order..., rest...))``; exact repeats compare equal
    and so count once.  Nulls in the other columns are carried as delivered.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_row")
    out = df.groupBy(*key).agg(packed)
    return out.select(*[F.col(k) for k in key], *[F.col(f"_row.{c}").alias(c) for c in [*order, *rest]]) \
              .select(*df.columns)


def series_partitions(sales: DataFrame, rows_a_task: int = 500_000, least_rows: int = 50_000) -> int:
    """How many partitions by series suit the rows of ``sales``: one for ``rows_a_task`` rows, or
    one for each core if that is more, as long as they get ``least_rows`` rows."""
    rows = sales.count()
    return max(1, -(-rows // rows_a_task), min(rows // least_rows, sales.sparkSession.sparkContext.defaultParallelism))


def partitioned_by_series(df: DataFrame, spec: PanelSpec = SALES, rows_a_task: int = 500_000, partitions: int | None = None) -> DataFrame:
    """``df`` hash-partitioned by the series keys, into as many ``partitions`` as its rows need if
    none are given.

    The number is always given, since adaptive execution would otherwise join partitions by
    their compressed size.  Sales rows compress to a few bytes, so a task would get millions of
    them, and its memory would grow with the table.
    """
    return df.repartition(series_partitions(df, rows_a_task) if partitions is None else partitions, *spec.keys)


def current_sales(sales: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """The current version of every (series, day): latest ``loaded_at``, then greatest ``id``.

    Rows are hash-partitioned by the series keys first, so the resolution, the daily grid
    and every later window over the series share one shuffle.
    """
    return latest_rows(partitioned_by_series(sales, spec), spec.row_key())


def densify(df: DataFrame, spec: PanelSpec = SALES, value_cols=None) -> DataFrame:
    """Add a row for every missing day between each series' own first and last day.

    Inserted rows have null values and ``inserted = true``.  Each row is expanded into the
    days up to (not including) the series' next row, so no global calendar is built and
    series never mix.
    """
    t = spec.time
    value_cols = list(value_cols or [c for c in df.columns if c not in spec.row_key()])
    nxt = F.lead(F.col(t)).over(spec.window())
    spans = df.select(*spec.keys, t, *value_cols, nxt.alias("_next"))
    grid = spans.select(
        *spec.keys, F.col(t).alias("_orig"), *value_cols,
        F.explode(F.sequence(F.col(t), F.coalesce(F.date_sub("_next", 1), F.col(t)))).alias(t))
    inserted = F.col(t) != F.col("_orig")
    return grid.select(
        *spec.keys, t,
        *[F.when(inserted, F.lit(None)).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
          for c in value_cols],
        inserted.alias("inserted"))


def fill_gaps(df: DataFrame, spec: PanelSpec = SALES, values: dict | None = None) -> DataFrame:
    """As ``densify``, with constants in inserted rows only; delivered nulls stay null."""
    value_cols = [c for c in df.columns if c not in spec.row_key()]
    values = values if values is not None else {c: 0 for c in value_cols}
    dense = densify(df, spec, value_cols)
    return dense.select(
        *spec.keys, spec.time,
        *[(F.when(F.col("inserted"), F.lit(values[c])).otherwise(F.col(c))
           .cast(df.schema[c].dataType).alias(c)) if c in values else F.col(c)
          for c in value_cols])


def sales_panel(sales: DataFrame, spec: PanelSpec = SALES) -> DataFrame:
    """The prepared panel: current rows, zero sales and promotions on missing days."""
    cur = current_sales(sales, spec).select(*spec.row_key(), "sales", "onpromotion")
    return fill_gaps(cur, spec, {"sales": 0.0, "onpromotion": 0})


def forward_fill(df: DataFrame, spec: PanelSpec, cols) -> DataFrame:
    """Carry the last non-null value of each column forward in time within each series."""
    w = spec.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in cols})


def backward_fill(df: DataFrame, spec: PanelSpec, cols) -> DataFrame:
    """Fill remaining nulls from the next non-null value, by a forward fill in reverse time."""
    w = spec.window(descending=True).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.coalesce(F.col(c), F.last(F.col(c), ignorenulls=True).over(w))
                           for c in cols})


def daily_fill(df: DataFrame, time: str, cols, keys=()) -> DataFrame:
    """Daily series without gaps: every day from first to last, NaN treated as missing,
    values carried forward, and leading gaps filled from the first present value."""
    spec = PanelSpec(keys=tuple(keys), time=time, target=cols[0])
    clean = df.select(*keys, time, *[nan_to_null(c).alias(c) for c in cols])
    dense = densify(clean, spec, list(cols)).drop("inserted")
    return backward_fill(forward_fill(dense, spec, cols), spec, cols)


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``_file_order``, the (file path, row index) position of each row in its files.

    Must be applied directly to a file scan.
    """
    return df.select("*", F.struct(F.col("_metadata.file_path"),
                                   F.col("_metadata.row_index")).alias("_file_order"))


def first_rows(df: DataFrame, subset, order_col: str) -> DataFrame:
    """Keep, for each distinct value of ``subset`` (nulls equal), the row first in ``order_col``."""
    cols = [c for c in df.columns if c != order_col]
    packed = F.min(F.struct(F.col(order_col), *[F.col(c) for c in cols])).alias("_row")
    return df.groupBy(*subset).agg(packed).select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_latest(existing: DataFrame, batch: DataFrame, key: list[str],
                 order=("loaded_at", "id")) -> DataFrame:
    """Upsert ``batch`` into ``existing``: new keys are inserted, a key is replaced when the
    batch holds a later version.  Idempotent: merging the same batch twice changes nothing."""
    return latest_rows(existing.unionByName(batch.select(*existing.columns)), key, order)
