"""How paydays, holidays and events move sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import day_flags
from panelcast.functions.scalar import mean_of_present
from panelcast.operators.windows import lag_columns
from panelcast.plans.common import load_panel
from panelcast.plans.panel import FOUR_WEEK_SEASONAL_MEAN_SQL, ZERO_FILL_SALES_SQL
from panelcast.sources import read_input
from panelcast.spec import SALES

ORDINARY = "ordinary"


def daily_events(holidays: DataFrame) -> DataFrame:
    """(date, events): each date's events as (locale, place, type), without moved holidays.

    One row a date, so that joining it repeats no panel row whatever the level of place.
    """
    event = F.struct("locale", F.trim("locale_name").alias("place"), "type")
    return holidays.where(~F.coalesce("transferred", F.lit(False))).groupBy("date").agg(F.collect_set(event).alias("events"))


def event_sales_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales of each product family on each type of day, against the same weekdays of the
    four weeks before.

    National events apply to all stores, regional ones to stores of that state and local ones
    to stores of that city, whatever spaces surround the names.  A day counts under each of
    its types; a day without any is ``ordinary``."""
    lags = lag_columns(SALES, "sales", 28, 1)
    rows = load_panel(spark, data_dir).select("store_nbr", "family", "date", "sales", mean_of_present([lags[f"sales_lag_{i}"] for i in (7, 14, 21, 28)]).alias("usual"))
    rows = rows.where(F.col("sales").isNotNull() & F.col("usual").isNotNull())
    stores = read_input(spark, data_dir, "store_info").select("store_nbr", F.trim("city").alias("city"), F.trim("state").alias("state"))
    rows = rows.join(stores, "store_nbr", "left")
    rows = rows.join(daily_events(read_input(spark, data_dir, "holiday_events")), "date", "left")

    def applies(event):
        place = F.when(event["locale"] == "Regional", F.col("state")).when(event["locale"] == "Local", F.col("city"))
        return (event["locale"] == "National") | F.coalesce(event["place"] == place, F.lit(False))

    types = F.coalesce(F.transform(F.filter("events", applies), lambda event: event["type"]), F.array().cast("array<string>"))
    types = F.array_distinct(F.concat(types, F.when(day_flags("date")["payday"], F.array(F.lit("payday"))).otherwise(F.array().cast("array<string>"))))
    rows = rows.select("family", "sales", "usual", F.explode(F.when(F.size(types) > 0, types).otherwise(F.array(F.lit(ORDINARY)))).alias("day_type"))
    found = rows.groupBy("day_type", "family").agg(F.count("*").alias("sales_rows"), F.avg("sales").alias("mean_sales"), F.avg("usual").alias("usual_sales"))
    return found.withColumn("lift", F.try_divide("mean_sales", "usual_sales"))


EVENT_SALES_LIFT_SQL = f"""
WITH usual AS ({FOUR_WEEK_SEASONAL_MEAN_SQL}),
days AS (
  SELECT u.*, p.sales, trim(s.city) AS city, trim(s.state) AS state
  FROM usual u JOIN ({ZERO_FILL_SALES_SQL}) p USING (store_nbr, family, date) LEFT JOIN store_info s USING (store_nbr)
  WHERE p.sales IS NOT NULL AND average_sales_last_4_weeks IS NOT NULL),
typed AS (
  SELECT d.store_nbr, d.family, d.date, h.type AS day_type FROM days d JOIN holiday_events h ON h.date = d.date AND NOT h.transferred
    AND (h.locale = 'National' OR h.locale = 'Regional' AND trim(h.locale_name) = d.state OR h.locale = 'Local' AND trim(h.locale_name) = d.city)
  UNION SELECT store_nbr, family, date, 'payday' FROM days WHERE day(date) = 15 OR date = last_day(date))
SELECT coalesce(day_type, '{ORDINARY}') AS day_type, family, count(*) AS sales_rows, avg(sales) AS mean_sales,
       avg(average_sales_last_4_weeks) AS usual_sales, avg(sales) / nullif(avg(average_sales_last_4_weeks), 0) AS lift
FROM days LEFT JOIN typed USING (store_nbr, family, date) GROUP BY ALL
"""
