"""Declared schemas of the raw inputs of the daily sales workload."""

from pyspark.sql import types as T

STORE_SALES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("onpromotion", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

STORE_INFO = T.StructType([
    T.StructField("store_nbr", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
])

STORE_TRANSACTIONS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()),
    T.StructField("transactions", T.LongType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("onpromotion", T.LongType()),
])

OIL_PRICES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("dcoilwtico", T.DoubleType()),
])

HOLIDAY_EVENTS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("locale", T.StringType()),
    T.StructField("locale_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("transferred", T.BooleanType()),
])

INPUT_SCHEMAS = {
    "store_sales": STORE_SALES,
    "store_info": STORE_INFO,
    "store_transactions": STORE_TRANSACTIONS,
    "forecast_requests": FORECAST_REQUESTS,
    "oil_prices": OIL_PRICES,
    "holiday_events": HOLIDAY_EVENTS,
}

# The date column of each input; store_info has none.
DATE_COLUMNS = {
    "store_sales": "date",
    "store_info": None,
    "store_transactions": "date",
    "forecast_requests": "date",
    "oil_prices": "date",
    "holiday_events": "date",
}
