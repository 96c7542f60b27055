"""The cleaning job and the joins that enrich the prepared panel.

``prepare_inputs`` reads the raw inputs with declared schemas, reports on them, resolves
repeated and restated sales deliveries, zero-fills sales gaps, carries oil prices over
missing days, de-duplicates holidays and writes every prepared table.  The join jobs add
store attributes, transactions, oil prices and city holidays to the prepared panel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.joins import join_covariate, join_events, join_static
from panelcast.operators.repair import (
    current_sales as resolve_current, daily_fill, first_rows, merge_latest, sales_panel, with_file_order,
)
from panelcast.plans.common import CURRENT_SALES_SQL, PANEL_CTES, load_panel
from panelcast.plans.quality import validation_report
from panelcast.session import checkpoint_root, job_folder
from panelcast.sources import SnapshotTable, read_input
from panelcast.spec import SALES

KEYS = ["store_nbr", "family", "date"]
HOLIDAY_COLUMNS = ["date", "type", "locale", "locale_name", "description", "transferred"]


def oil_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily oil prices from the first to the last listed day, NaN as missing, carried
    forward, with the leading gap filled from the first present price."""
    return daily_fill(read_input(spark, data_dir, "oil_prices"), "date", ["dcoilwtico"])


def dedupe_holidays(holidays: DataFrame, subset=("date", "locale")) -> DataFrame:
    """One row per distinct ``subset`` value: the first in file order.

    ``holidays`` must be the file scan itself, so that the file position is known.
    """
    ordered = with_file_order(holidays)
    return first_rows(ordered, list(subset), "_file_order").select(*holidays.columns)


def holiday_dedupe(spark: SparkSession, data_dir: str, subset=("date", "locale")) -> DataFrame:
    """Holiday calendar with one row per date and locale, the first in file order."""
    return dedupe_holidays(read_input(spark, data_dir, "holiday_events"), subset)


def store_attributes(stores: DataFrame) -> DataFrame:
    return stores.select("store_nbr", "city", "state", F.col("type").alias("store_type"), "cluster")


def sales_with_store_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared panel row with its store's city, state, format and cluster."""
    panel = load_panel(spark, data_dir)
    stores = store_attributes(read_input(spark, data_dir, "store_info"))
    return join_static(panel, stores, "store_nbr").select(
        *KEYS, "sales", "onpromotion", "city", "state", "store_type", "cluster")


def sales_with_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared panel row with the store's transaction count of that day, or null."""
    panel = load_panel(spark, data_dir).select(*KEYS, "sales")
    trans = read_input(spark, data_dir, "store_transactions").distinct()
    return join_covariate(panel, trans, ["date", "store_nbr"]).select(*KEYS, "sales", "transactions")


def sales_with_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared panel row with the gap-filled oil price of its day."""
    panel = load_panel(spark, data_dir).select(*KEYS, "sales")
    oil = oil_fill(spark, data_dir)
    return panel.join(oil, "date", "left").select(*KEYS, "sales", "dcoilwtico")


def sales_with_city_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared panel row with the holiday whose place name equals the store's city."""
    attrs = sales_with_store_attributes(spark, data_dir)
    holidays = holiday_dedupe(spark, data_dir).select(
        "date", "locale_name", F.col("type").alias("holiday_type"),
        F.col("description").alias("holiday_description"), "transferred")
    out = join_events(attrs, holidays, ["date", "city"], ["date", "locale_name"],
                      ["holiday_type", "holiday_description", "transferred"])
    return out.select(*KEYS, "sales", "city", "holiday_type", "holiday_description", "transferred")


def prepare_inputs(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                   require_balanced: bool = False) -> DataFrame:
    """Run the whole cleaning job and return the prepared sales panel as written.

    Writes ``validation_report``, ``sales``, ``oil``, ``holidays`` and ``transactions``
    below ``output_dir`` (default: a ``prepared`` folder below the checkpoint root).  Each
    output is a ``SnapshotTable``: a rerun commits a new snapshot that replaces the previous
    one for readers, never appends to it, and deletes nothing.
    """
    out = (output_dir or f"{checkpoint_root(spark)}/panelcast/prepared").rstrip("/")
    raw = {n: read_input(spark, data_dir, n) for n in
           ["store_sales", "store_info", "oil_prices", "holiday_events", "store_transactions"]}

    def commit(df: DataFrame, name: str) -> None:
        SnapshotTable(spark, f"{out}/{name}").write(df)

    commit(validation_report(spark, data_dir, ("balanced",) if require_balanced else ()), "validation_report")
    panel = sales_panel(raw["store_sales"], SALES)
    commit(panel.sortWithinPartitions(*KEYS), "sales")
    commit(daily_fill(raw["oil_prices"], "date", ["dcoilwtico"]), "oil")
    commit(dedupe_holidays(raw["holiday_events"]), "holidays")
    commit(raw["store_transactions"].distinct(), "transactions")
    return SnapshotTable(spark, f"{out}/sales").read()


def merge_batch(table: SnapshotTable, batch: DataFrame, key=tuple(KEYS)) -> DataFrame:
    """Upsert ``batch`` into the newest snapshot of ``table`` and commit the result as the
    next snapshot.  The previous snapshot stays readable until the new one is complete."""
    current = table.read()
    merged = latest_or_batch(current, batch, list(key))
    version = table.write(merged)
    return table.read(before=version + 1)


def latest_or_batch(current: DataFrame | None, batch: DataFrame, key) -> DataFrame:
    if current is None:
        return resolve_current(batch, SALES)
    return merge_latest(current.repartition(*SALES.keys), batch.repartition(*SALES.keys), key)


def merge_sales_deliveries(spark: SparkSession, data_dir: str, split_at="2023-06-01 00:00:00",
                           table_path: str | None = None) -> DataFrame:
    """Current sales up to ``split_at``, then the later deliveries merged in as a batch.

    The table lives as committed snapshots (default: a fresh folder below the checkpoint
    root); the result equals the current rows of the whole input for any ``split_at``.
    """
    at = dt.datetime.fromisoformat(str(split_at))
    sales = read_input(spark, data_dir, "store_sales")
    table = SnapshotTable(spark, table_path or job_folder(spark, "current_sales"))
    if table.version() is None:
        table.write(resolve_current(sales.where(F.col("loaded_at") < F.lit(at)), SALES))
    return merge_batch(table, sales.where(F.col("loaded_at") >= F.lit(at)))


# DuckDB statements stating the results of the jobs above over the raw tables.

OIL_FILL_SQL = """
WITH clean AS (SELECT date, CASE WHEN isnan(dcoilwtico) THEN NULL ELSE dcoilwtico END AS p FROM oil_prices),
days AS (SELECT CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP),
                                           INTERVAL 1 DAY)) AS DATE) AS date FROM oil_prices),
joined AS (SELECT d.date, c.p FROM days d LEFT JOIN clean c USING (date)),
filled AS (SELECT date, last_value(p IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
           FROM joined)
SELECT date, coalesce(f, (SELECT p FROM clean WHERE p IS NOT NULL ORDER BY date LIMIT 1)) AS dcoilwtico FROM filled
"""

HOLIDAY_DEDUPE_SQL = """
SELECT date, type, locale, locale_name, description, transferred FROM (
  SELECT *, row_number() OVER (PARTITION BY date, locale ORDER BY _pos) AS _rn
  FROM (SELECT *, row_number() OVER () AS _pos FROM holiday_events)
) WHERE _rn = 1
"""

SALES_WITH_STORE_ATTRIBUTES_SQL = f"""
WITH {PANEL_CTES}
SELECT p.store_nbr, p.family, p.date, p.sales, p.onpromotion, s.city, s.state, s.type AS store_type, s.cluster
FROM panel p LEFT JOIN store_info s ON p.store_nbr = s.store_nbr
"""

SALES_WITH_TRANSACTIONS_SQL = f"""
WITH {PANEL_CTES}
SELECT p.store_nbr, p.family, p.date, p.sales, t.transactions
FROM panel p LEFT JOIN (SELECT DISTINCT * FROM store_transactions) t
  ON p.date = t.date AND p.store_nbr = t.store_nbr
"""

SALES_WITH_OIL_SQL = f"""
WITH {PANEL_CTES}, oil AS ({OIL_FILL_SQL})
SELECT p.store_nbr, p.family, p.date, p.sales, o.dcoilwtico
FROM panel p LEFT JOIN oil o ON p.date = o.date
"""

SALES_WITH_CITY_HOLIDAYS_SQL = f"""
WITH {PANEL_CTES}, hol AS ({HOLIDAY_DEDUPE_SQL})
SELECT p.store_nbr, p.family, p.date, p.sales, s.city, h.type AS holiday_type,
       h.description AS holiday_description, h.transferred
FROM panel p LEFT JOIN store_info s ON p.store_nbr = s.store_nbr
LEFT JOIN hol h ON p.date = h.date AND s.city = h.locale_name
"""

PREPARE_INPUTS_SQL = f"WITH {PANEL_CTES} SELECT * FROM panel"

MERGE_SALES_DELIVERIES_SQL = CURRENT_SALES_SQL
