"""Validation and profiling jobs over the raw inputs.

Every check is an aggregation with partial (map-side) aggregation, so only per-partition
summaries cross the network.  The sales table, the one that grows with the data, is shuffled
once by series in ``sales_validation``; every other sales statistic reuses that
partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.quality import (
    duplicate_count, gap_histogram, key_coverage, null_profile as null_counts,
    series_balance, table_summary as summarize,
)
from panelcast.operators.repair import densify, partitioned_by_series
from panelcast.plans.common import CURRENT_SALES_SQL, load_current_sales
from panelcast.sources import read_input
from panelcast.sources.schemas import DATE_COLUMNS
from panelcast.spec import PanelSpec, SALES

RAW_TABLES = ["store_sales", "store_info", "oil_prices", "holiday_events", "store_transactions",
              "forecast_requests"]
STORE_TABLES = ["store_sales", "store_info", "store_transactions", "forecast_requests"]

# Key subsets whose repeats the cleaning job removes, per table.
DUPLICATE_SUBSETS = {
    "store_sales": ["*", ["id"], ["store_nbr", "family", "date"]],
    "holiday_events": ["*", ["date", "locale"], ["date", "locale", "description"], ["date", "locale_name"]],
    "store_transactions": ["*", ["date", "store_nbr"]],
    "oil_prices": [["date"]],
}


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and fraction of every column of every raw table (NaN counts as null)."""
    return _union([null_counts(t, read_input(spark, data_dir, t)) for t in RAW_TABLES])


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows beyond the first among equal values of each checked column subset."""
    frames = []
    for table, subsets in DUPLICATE_SUBSETS.items():
        df = read_input(spark, data_dir, table)
        frames += [duplicate_count(table, df, s) for s in subsets]
    return _union(frames)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and date range of every raw table."""
    return _union([summarize(t, read_input(spark, data_dir, t), DATE_COLUMNS[t]) for t in RAW_TABLES])


def store_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stores of each table, how many the store master lacks and how many it misses."""
    master = read_input(spark, data_dir, "store_info")
    return _union([key_coverage(t, read_input(spark, data_dir, t), master, "store_nbr")
                   for t in STORE_TABLES])


def approx_key_coverage(spark: SparkSession, data_dir: str, rsd: float = 0.005,
                        exact_below: int = 1000) -> DataFrame:
    """HyperLogLog estimates of distinct stores and series per table, from one pass each.

    An estimate below ``exact_below`` is replaced by the exact count, which is cheap there
    because so few distinct values exist (partial aggregation keeps them few per task).
    """
    rows = []
    for t in STORE_TABLES:
        df = read_input(spark, data_dir, t)
        has_family = "family" in df.columns
        series = F.when(F.col("store_nbr").isNotNull() & F.col("family").isNotNull(),
                        F.struct("store_nbr", "family")) if has_family else None
        aggs = [F.approx_count_distinct("store_nbr", rsd).alias("stores")]
        if has_family:
            aggs.append(F.approx_count_distinct(series, rsd).alias("series"))
        est = df.agg(*aggs).first()
        stores, pairs = est["stores"], est["series"] if has_family else None
        small = [F.count_distinct("store_nbr").alias("stores")] if stores < exact_below else []
        if has_family and pairs < exact_below:
            small.append(F.count_distinct(series).alias("series"))
        if small:
            exact = df.agg(*small).first().asDict()
            stores = exact.get("stores", stores)
            pairs = exact.get("series", pairs)
        rows.append((t, int(stores), None if pairs is None else int(pairs)))
    return spark.createDataFrame(rows, "table_name string, approx_stores bigint, approx_series bigint")


def date_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of day gaps between consecutive rows of each series of three tables."""
    sales = load_current_sales(spark, data_dir)
    trans = read_input(spark, data_dir, "store_transactions").distinct()
    oil = read_input(spark, data_dir, "oil_prices")
    return _union([
        gap_histogram("store_sales", sales, SALES),
        gap_histogram("store_transactions", trans, PanelSpec(("store_nbr",), "date", "transactions")),
        gap_histogram("oil_prices", oil, PanelSpec((), "date", "dcoilwtico")),
    ])


def gap_holiday_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing sales days on the daily grid, counted by the holiday type of their date.

    Missing rows are first counted per date, so the join with the (raw, un-deduplicated)
    holiday calendar and the final count run over at most one row per calendar day.
    """
    dense = densify(load_current_sales(spark, data_dir).select(*SALES.row_key(), "sales"), SALES, ["sales"])
    per_day = dense.where(F.col("sales").isNull()).groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    holidays = read_input(spark, data_dir, "holiday_events").select("date", F.col("type").alias("holiday_type"))
    matched = per_day.join(holidays, "date", "left")
    return matched.groupBy(F.coalesce("holiday_type", F.lit("no holiday")).alias("holiday_type")) \
                  .agg(F.sum("n").cast("long").alias("missing_days"))


def series_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every sales series has the same number of current rows; never raises."""
    return series_balance(load_current_sales(spark, data_dir), SALES.keys)


def _check_rows(table: str, values: dict) -> DataFrame:
    """(table_name, check, value) rows from named one-row columns, as text."""
    entries = F.array(*[F.struct(F.lit(name).alias("check"), col.cast("string").alias("value"))
                        for name, col in values.items()])
    return F.lit(table), entries


def _report(df: DataFrame, table: str, values: dict) -> DataFrame:
    name, entries = _check_rows(table, values)
    return df.select(name.alias("table_name"), F.inline(entries))


def sales_validation(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """The sales checks of the validation report from one shuffle by series.

    Rows are hash-partitioned by (store_nbr, family); grouping by the whole row, then by
    (store, family, date), then by series all reuse that partitioning, so no further
    exchange of sales rows happens.  Only the distinct store numbers meet the store master.
    """
    keyed = partitioned_by_series(sales)
    by_row = keyed.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("n"))
    by_key = by_row.groupBy(*SALES.row_key()).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("sales").isNull(), F.col("n")).otherwise(0)).alias("null_sales"),
        F.sum(F.when(F.col("onpromotion").isNull(), F.col("n")).otherwise(0)).alias("null_onpromotion"))
    by_series = by_key.groupBy(*SALES.keys).agg(
        F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("days"), F.sum("null_sales").alias("null_sales"),
        F.sum("null_onpromotion").alias("null_onpromotion"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    totals = by_series.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).alias("distinct_rows"),
        F.coalesce(F.sum("days"), F.lit(0)).alias("keys"),
        F.coalesce(F.sum("null_sales"), F.lit(0)).alias("null_sales"),
        F.coalesce(F.sum("null_onpromotion"), F.lit(0)).alias("null_onpromotion"),
        F.count(F.lit(1)).alias("series"), F.min("days").alias("min_days"), F.max("days").alias("max_days"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    known = stores.select("store_nbr").distinct().withColumn("_known", F.lit(True))
    unknown = sales.select("store_nbr").distinct().join(known, "store_nbr", "left") \
                   .agg(F.count_if(F.col("_known").isNull()).alias("unknown_stores"))
    both = totals.crossJoin(unknown)
    return _report(both, "store_sales", {
        "rows": F.col("rows"),
        "exact_repeats": F.col("rows") - F.col("distinct_rows"),
        "first_date": F.col("first_date"),
        "last_date": F.col("last_date"),
        "repeated_keys": F.col("rows") - F.col("keys"),
        "null_sales": F.col("null_sales"),
        "null_onpromotion": F.col("null_onpromotion"),
        "series": F.col("series"),
        "min_series_rows": F.col("min_days"),
        "max_series_rows": F.col("max_days"),
        "balanced": F.col("min_days") == F.col("max_days"),
        "unknown_stores": F.col("unknown_stores"),
    })


def _small_table_checks(table: str, df: DataFrame, time: str | None, extra: dict) -> DataFrame:
    """rows, exact_repeats, the date range and ``extra`` aggregates of a table."""
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    aggs = [F.count(F.lit(1)).alias("rows")]
    if time:
        aggs += [F.min(time).alias("first_date"), F.max(time).alias("last_date")]
    aggs += [c.alias(n) for n, c in extra.items()]
    stats = df.agg(*aggs).crossJoin(distinct_rows)
    values = {"rows": F.col("rows"), "exact_repeats": F.col("rows") - F.col("distinct_rows")}
    if time:
        values.update({"first_date": F.col("first_date"), "last_date": F.col("last_date")})
    values.update({n: F.col(n) for n in extra})
    return _report(stats, table, values)


def validation_report(spark: SparkSession, data_dir: str, raise_on=()) -> DataFrame:
    """The cleaning job's input validation as (table_name, check, value) rows.

    ``raise_on`` names checks that must pass ('balanced', 'unknown_stores'); by default
    the report only reports.
    """
    t = {n: read_input(spark, data_dir, n) for n in
         ["store_sales", "store_info", "oil_prices", "holiday_events", "store_transactions"]}
    holiday_keys = t["holiday_events"].groupBy("date", "locale").count()
    report = _union([
        sales_validation(t["store_sales"], t["store_info"]),
        _small_table_checks("store_info", t["store_info"], None, {}),
        _small_table_checks("oil_prices", t["oil_prices"], "date", {
            "missing_prices": F.count_if(F.col("dcoilwtico").isNull() | F.isnan("dcoilwtico"))}),
        _small_table_checks("holiday_events", t["holiday_events"], "date", {}).unionByName(
            holiday_keys.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("x"))
            .select(F.lit("holiday_events").alias("table_name"), F.lit("repeated_date_locale").alias("check"),
                    F.col("x").cast("string").alias("value"))),
        _small_table_checks("store_transactions", t["store_transactions"], "date", {}),
    ])
    if raise_on:
        rows = {r["check"]: r["value"] for r in
                report.where((F.col("table_name") == "store_sales") & F.col("check").isin(*raise_on)).collect()}
        if rows.get("balanced") == "false":
            raise ValueError("sales series have different lengths")
        if rows.get("unknown_stores") not in (None, "0"):
            raise ValueError(f"{rows['unknown_stores']} sales stores are missing from store_info")
    return report


# DuckDB statements stating the results of the jobs above over the raw tables.

def _null_profile_sql() -> str:
    from panelcast.sources.schemas import INPUT_SCHEMAS
    from pyspark.sql import types as T
    parts = []
    for table in RAW_TABLES:
        for f in INPUT_SCHEMAS[table].fields:
            miss = f"{f.name} IS NULL"
            if isinstance(f.dataType, T.DoubleType):
                miss = f"({f.name} IS NULL OR isnan({f.name}))"
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                         f"CAST(count(*) FILTER (WHERE {miss}) AS BIGINT) AS nulls, "
                         f"CAST(count(*) FILTER (WHERE {miss}) AS DOUBLE) / nullif(count(*), 0) AS fraction "
                         f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()


def _duplicate_counts_sql() -> str:
    parts = []
    for table, subsets in DUPLICATE_SUBSETS.items():
        for s in subsets:
            label = "*" if s == "*" else ",".join(s)
            cols = "*" if s == "*" else ", ".join(s)
            parts.append(f"SELECT '{table}' AS table_name, '{label}' AS subset, "
                         f"CAST((SELECT count(*) FROM {table}) - "
                         f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})) AS BIGINT) AS extra_rows")
    return "\nUNION ALL\n".join(parts)


DUPLICATE_COUNTS_SQL = _duplicate_counts_sql()

TABLE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count, "
    + (f"min({DATE_COLUMNS[t]}) AS first_date, max({DATE_COLUMNS[t]}) AS last_date "
       if DATE_COLUMNS[t] else "CAST(NULL AS DATE) AS first_date, CAST(NULL AS DATE) AS last_date ")
    + f"FROM {t}" for t in RAW_TABLES)

STORE_KEY_COVERAGE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name,
       CAST((SELECT count(DISTINCT store_nbr) FROM {t}) AS BIGINT) AS stores,
       CAST((SELECT count(*) FROM (SELECT DISTINCT store_nbr FROM {t} WHERE store_nbr IS NOT NULL) x
             WHERE store_nbr NOT IN (SELECT store_nbr FROM store_info WHERE store_nbr IS NOT NULL)) AS BIGINT) AS unknown_stores,
       CAST((SELECT count(*) FROM (SELECT DISTINCT store_nbr FROM store_info WHERE store_nbr IS NOT NULL) x
             WHERE store_nbr NOT IN (SELECT store_nbr FROM {t} WHERE store_nbr IS NOT NULL)) AS BIGINT) AS missing_stores
""" for t in STORE_TABLES)

DATE_GAP_HISTOGRAM_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL}),
g AS (
  SELECT 'store_sales' AS table_name,
         date - lag(date) OVER (PARTITION BY store_nbr, family ORDER BY date) AS gap_days FROM cur
  UNION ALL
  SELECT 'store_transactions', date - lag(date) OVER (PARTITION BY store_nbr ORDER BY date)
  FROM (SELECT DISTINCT * FROM store_transactions)
  UNION ALL
  SELECT 'oil_prices', date - lag(date) OVER (ORDER BY date) FROM oil_prices
)
SELECT table_name, CAST(gap_days AS INTEGER) AS gap_days, CAST(count(*) AS BIGINT) AS occurrences
FROM g WHERE gap_days IS NOT NULL GROUP BY ALL
"""

GAP_HOLIDAY_EXPLANATION_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL}),
spans AS (SELECT store_nbr, family, min(date) AS lo, max(date) AS hi FROM cur GROUP BY ALL),
grid AS (SELECT store_nbr, family,
                CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
         FROM spans),
missing AS (
  SELECT g.date FROM grid g LEFT JOIN cur c USING (store_nbr, family, date) WHERE c.sales IS NULL
)
SELECT coalesce(h.type, 'no holiday') AS holiday_type, CAST(count(*) AS BIGINT) AS missing_days
FROM missing m LEFT JOIN holiday_events h ON m.date = h.date
GROUP BY ALL
"""

SERIES_BALANCE_CHECK_SQL = f"""
WITH cur AS ({CURRENT_SALES_SQL}),
sizes AS (SELECT store_nbr, family, count(*) AS n FROM cur GROUP BY ALL)
SELECT CAST(count(*) AS BIGINT) AS series, CAST(min(n) AS BIGINT) AS min_rows,
       CAST(max(n) AS BIGINT) AS max_rows, min(n) = max(n) AS balanced
FROM sizes
"""


def _validation_sql() -> str:
    def base(t, time):
        rows = [f"SELECT '{t}' AS table_name, 'rows' AS \"check\", CAST(count(*) AS VARCHAR) AS value FROM {t}",
                f"SELECT '{t}', 'exact_repeats', CAST((SELECT count(*) FROM {t}) - "
                f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS VARCHAR)"]
        if time:
            rows += [f"SELECT '{t}', 'first_date', CAST(min({time}) AS VARCHAR) FROM {t}",
                     f"SELECT '{t}', 'last_date', CAST(max({time}) AS VARCHAR) FROM {t}"]
        return rows
    parts = base("store_sales", "date") + base("store_info", None) + base("oil_prices", "date") \
        + base("holiday_events", "date") + base("store_transactions", "date")
    parts += [
        "SELECT 'store_sales', 'repeated_keys', CAST((SELECT count(*) FROM store_sales) - "
        "(SELECT count(*) FROM (SELECT DISTINCT store_nbr, family, date FROM store_sales)) AS VARCHAR)",
        "SELECT 'store_sales', 'null_sales', CAST(count(*) FILTER (WHERE sales IS NULL) AS VARCHAR) FROM store_sales",
        "SELECT 'store_sales', 'null_onpromotion', CAST(count(*) FILTER (WHERE onpromotion IS NULL) AS VARCHAR) "
        "FROM store_sales",
        "SELECT 'store_sales', 'series', CAST(count(*) AS VARCHAR) FROM (SELECT DISTINCT store_nbr, family "
        "FROM store_sales)",
        f"SELECT 'store_sales', 'min_series_rows', CAST(min(n) AS VARCHAR) FROM (SELECT count(*) AS n FROM "
        f"({CURRENT_SALES_SQL}) GROUP BY store_nbr, family)",
        f"SELECT 'store_sales', 'max_series_rows', CAST(max(n) AS VARCHAR) FROM (SELECT count(*) AS n FROM "
        f"({CURRENT_SALES_SQL}) GROUP BY store_nbr, family)",
        f"SELECT 'store_sales', 'balanced', CASE WHEN min(n) = max(n) THEN 'true' WHEN min(n) <> max(n) "
        f"THEN 'false' END FROM (SELECT count(*) AS n FROM ({CURRENT_SALES_SQL}) GROUP BY store_nbr, family)",
        "SELECT 'store_sales', 'unknown_stores', CAST(count(*) AS VARCHAR) FROM (SELECT DISTINCT store_nbr "
        "FROM store_sales) s WHERE NOT EXISTS (SELECT 1 FROM store_info i WHERE i.store_nbr = s.store_nbr)",
        "SELECT 'oil_prices', 'missing_prices', CAST(count(*) FILTER (WHERE dcoilwtico IS NULL OR "
        "isnan(dcoilwtico)) AS VARCHAR) FROM oil_prices",
        "SELECT 'holiday_events', 'repeated_date_locale', CAST((SELECT count(*) FROM holiday_events) - "
        "(SELECT count(*) FROM (SELECT DISTINCT date, locale FROM holiday_events)) AS VARCHAR)",
    ]
    return "\nUNION ALL\n".join(parts)


VALIDATION_REPORT_SQL = _validation_sql()
