"""The supervised feature table and the fitted preprocessing jobs over it.

``build_supervised`` joins the prepared panel with transactions and oil prices while it is
still narrow, computes every lag array, target and the trend over windows of the
series, and only then adds store attributes and city holidays by broadcast joins.  Sales
rows are shuffled once, by series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import calendar_columns, fourier_columns
from panelcast.functions.scalar import mean_of_present
from panelcast.operators.evaluate import as_date
from panelcast.operators.joins import join_events
from panelcast.operators.preprocess import (
    MISSING_CATEGORY, array_features, fill_value, group_median_fill, medians, minmax_stats, moments,
    one_hot, ranges, scale_value, standard_stats, vocabularies,
)
from panelcast.operators.repair import daily_fill, partitioned_by_series, series_partitions
from panelcast.operators.windows import add_lag_arrays, target_columns, trend_column
from panelcast.plans.cleaning import dedupe_holidays, store_attributes
from panelcast.plans.common import DEFAULT_CUTOFF, PANEL_CTES, load_panel
from panelcast.session import job_folder
from panelcast.sources import read_input, write_table
from panelcast.spec import SALES

KEYS = ["store_nbr", "family", "date"]
HORIZON = 7
LAGS = 28
LAG_ARRAYS = ["sales_lags", "dcoilwtico_lags", "transactions_lags"]
CATEGORICAL = ["family", "city", "state", "store_type", "holiday_type"]
TARGETS = [f"multi_step_{h}" for h in range(1, HORIZON + 1)]
SEASONAL_POSITIONS = [7, 14, 21, 28]


def build_supervised(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series and origin day: onpromotion, seven targets, three 28-day lag arrays,
    store attributes, the city holiday type and the trend.  Origins without all seven
    targets are dropped."""
    panel = load_panel(spark, data_dir)
    trans = read_input(spark, data_dir, "store_transactions").distinct()
    oil = daily_fill(read_input(spark, data_dir, "oil_prices"), "date", ["dcoilwtico"])
    narrow = panel.select(*KEYS, "sales", "onpromotion") \
        .join(trans, ["date", "store_nbr"], "left") \
        .join(oil, "date", "left")
    # A join with many transactions deals the rows anew.
    narrow = partitioned_by_series(narrow, partitions=series_partitions(read_input(spark, data_dir, "store_sales")))
    framed = add_lag_arrays(narrow, {name.removesuffix("_lags"): name for name in LAG_ARRAYS}).select(
        *KEYS, "onpromotion",
        *[c.cast("double").alias(n) for n, c in target_columns(SALES, HORIZON, 0).items()],
        *LAG_ARRAYS, trend_column(SALES).alias("trend"))
    framed = framed.dropna(subset=TARGETS)
    stores = store_attributes(read_input(spark, data_dir, "store_info"))
    holidays = dedupe_holidays(read_input(spark, data_dir, "holiday_events")) \
        .select("date", "locale_name", F.col("type").alias("holiday_type"))
    enriched = framed.join(stores, "store_nbr", "left")
    enriched = join_events(enriched, holidays, ["date", "city"], ["date", "locale_name"], ["holiday_type"])
    return enriched.select(*KEYS, "onpromotion", *TARGETS, *LAG_ARRAYS, "city", "state", "store_type",
                           "cluster", "holiday_type", "trend")


def persist(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the checkpoint root and read it back, so repeated
    use reads stored rows instead of recomputing the lineage (and survives executor loss)."""
    path = job_folder(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)


def supervised_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supervised table, stored once for the repeated model fits that read it."""
    return persist(spark, build_supervised(spark, data_dir), "supervised_table")


# ---- fitted preprocessing ----

def numeric_features() -> list[tuple[str, F.Column]]:
    """The 86 median-imputed features: each lag position, onpromotion and cluster."""
    feats = []
    for a in LAG_ARRAYS:
        feats += array_features(a, LAGS)
    return feats + [("onpromotion", F.col("onpromotion").cast("double")),
                    ("cluster", F.col("cluster").cast("double"))]


def seasonal_mean_feature() -> F.Column:
    """Mean of the sales 7, 14, 21 and 28 days before the origin, skipping missing weeks."""
    return mean_of_present([F.col("sales_lags")[p - 1] for p in SEASONAL_POSITIONS])


def categorical_filled(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(MISSING_CATEGORY))


def training_rows(df: DataFrame, cutoff) -> DataFrame:
    return df.where(F.col("date") < F.lit(as_date(cutoff)))


def joined_values(features: list[tuple[str, F.Column]]) -> F.Column:
    """``features``, which hold all lag positions in a row, as one array of doubles.

    Lag arrays are taken whole: single expressions for their 84 positions make a generated
    method too long for the JVM to compile, which takes several times longer.
    """
    start = [n for n, _ in features].index(f"{LAG_ARRAYS[0]}_1")
    others = [[c.cast("double") for _, c in part] for part in (features[:start], features[start + len(LAG_ARRAYS) * LAGS:])]
    before, after = [[F.array(*part)] if part else [] for part in others]
    return F.concat(*before, *[F.col(a).cast("array<double>") for a in LAG_ARRAYS], *after)


def _adjusted_lags(name: str, fill: dict, scale: dict) -> F.Column:
    """A lag array with every position filled and scaled by its own numbers."""
    def numbers(position: str) -> F.Column:
        center, spread = scale.get(position, (None, None))
        return F.struct(F.lit(fill.get(position)).cast("double").alias("fill"), F.lit(float(center or 0)).alias("center"),
                        F.lit(float(spread or 1)).alias("spread"))

    def adjusted(x: F.Column, by: F.Column) -> F.Column:
        x = F.coalesce(x.cast("double"), by["fill"]) if fill else x.cast("double")
        return (x - by["center"]) / by["spread"] if scale else x

    return F.zip_with(name, F.array(*[numbers(f"{name}_{i + 1}") for i in range(LAGS)]), adjusted)


def _adjusted_columns(fill: dict, scale: dict) -> list[F.Column]:
    single = [scale_value(fill_value(F.col(c).cast("double"), fill.get(c)), *scale.get(c, (None, None))).alias(c) for c in ("onpromotion", "cluster")]
    return [*[_adjusted_lags(a, fill, scale).alias(a) for a in LAG_ARRAYS], *single]


def impute_median_columns(df: DataFrame, cutoff=DEFAULT_CUTOFF, exact: bool = True) -> DataFrame:
    feats = numeric_features()
    fill = medians(training_rows(df, cutoff), feats, exact, values=joined_values(feats))
    return df.select(*KEYS, *_adjusted_columns(fill, {}))


def impute_categorical_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing categories of the model features become the constant category."""
    sup = supervised_table(spark, data_dir)
    return sup.select("store_nbr", categorical_filled("family").alias("family"), "date",
                      *[categorical_filled(c).alias(c) for c in ["city", "state", "store_type", "holiday_type"]])


def median_impute(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Nulls of the 86 numeric features become each feature's exact training median."""
    return impute_median_columns(supervised_table(spark, data_dir), cutoff, exact=True)


def approx_median_impute(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """As ``median_impute`` with approximate medians of bounded rank error."""
    return impute_median_columns(supervised_table(spark, data_dir), cutoff, exact=False)


def group_median_impute(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Missing transactions become the store's training median, else the overall one."""
    from panelcast.plans.cleaning import sales_with_transactions
    rows = sales_with_transactions(spark, data_dir).select(*KEYS, "transactions")
    filled = group_median_fill(rows, training_rows(rows, cutoff), "transactions", "store_nbr")
    return filled.select(*KEYS, F.col("transactions").cast("double"))


def _scaled_numeric(spark, data_dir, cutoff, kind: str) -> DataFrame:
    sup = supervised_table(spark, data_dir)
    feats = numeric_features()
    train = training_rows(sup, cutoff)
    values = joined_values(feats)
    fill = medians(train, feats, values=values)
    stats = standard_stats(moments(train, feats, values, fill)) if kind == "standard" else minmax_stats(ranges(train, feats, values, fill))
    return sup.select(*KEYS, *_adjusted_columns(fill, stats))


def standardize(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Median-imputed features scaled to zero mean and unit population deviation on training rows."""
    return _scaled_numeric(spark, data_dir, cutoff, "standard")


def min_max_scale(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Median-imputed features scaled to the training range, not clipped."""
    return _scaled_numeric(spark, data_dir, cutoff, "minmax")


def one_hot_encode(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF, drop_first: bool = False) -> DataFrame:
    """Indicators of the categories seen in training rows; unseen values encode as zeros."""
    cats = impute_categorical_constant(spark, data_dir)
    vocab = vocabularies(training_rows(cats, cutoff), CATEGORICAL)
    feats = one_hot(CATEGORICAL, vocab, drop_first)
    return cats.select(*KEYS, F.array(*[c for _, c in feats]).alias("onehot"))


# ---- the model design ----

def with_calendar(df: DataFrame) -> DataFrame:
    """``df`` with the calendar fields of each row's date."""
    return df.withColumns(calendar_columns("date"))


def with_seasonal_mean(df: DataFrame) -> DataFrame:
    """``df`` with the mean sales on the same weekday of the last four weeks."""
    return df.withColumn("average_sales_last_4_weeks", seasonal_mean_feature())


def design_inputs(df: DataFrame) -> DataFrame:
    """Supervised rows with filled categories, calendar fields and the seasonal mean, ready for
    a design.  Calendar fields and means that the rows already have are used as they are."""
    added = {n: c for n, c in calendar_columns("date").items()} | {"average_sales_last_4_weeks": seasonal_mean_feature()}
    return df.select("*", *[categorical_filled(c).alias(f"_cat_{c}") for c in CATEGORICAL],
                     *[c.alias(n) for n, c in added.items() if n not in df.columns])


def raw_design_features(vocab: dict, drop_first: bool) -> list[tuple[str, F.Column]]:
    """Every unscaled design feature of a row, in design order."""
    onehot = one_hot([f"_cat_{c}" for c in CATEGORICAL], {f"_cat_{c}": v for c, v in vocab.items()}, drop_first)
    onehot = [(n[len("_cat_"):], c) for n, c in onehot]
    numeric = numeric_features() + [("store_nbr", F.col("store_nbr").cast("double")),
                                    ("trend", F.col("trend").cast("double")),
                                    ("average_sales_last_4_weeks", F.col("average_sales_last_4_weeks"))]
    cal = [(n, F.col(n).cast("double")) for n in calendar_columns("date")]
    four = list(fourier_columns("date", 10).items())
    return onehot + numeric + cal + four


def fit_design(train: DataFrame, scaler: str = "standard", drop_first: bool | None = None,
               exact_medians: bool = True) -> dict:
    """Fit categories, medians and scaling statistics on ``train`` (supervised rows)."""
    drop_first = (scaler == "standard") if drop_first is None else drop_first
    rows = design_inputs(train)
    vocab = vocabularies(rows.select(*[F.col(f"_cat_{c}").alias(c) for c in CATEGORICAL]), CATEGORICAL)
    raw = raw_design_features(vocab, drop_first)
    imputed = imputed_names()
    imputable = [f for f in raw if f[0] in imputed]
    fill = medians(rows, imputable, exact_medians, values=joined_values(imputable))
    stats = (moments if scaler == "standard" else ranges)(rows, raw, joined_values(raw), fill)
    scale = standard_stats(stats) if scaler == "standard" else minmax_stats(stats)
    return {"scaler": scaler, "drop_first": drop_first, "vocab": vocab, "medians": fill,
            "scale": {n: list(v) for n, v in scale.items()}, "names": [n for n, _ in raw]}


def imputed_names() -> set[str]:
    names = {f"{a}_{i + 1}" for a in LAG_ARRAYS for i in range(LAGS)}
    return names | {"onpromotion", "cluster", "average_sales_last_4_weeks"}


def design_values(design: dict) -> F.Column:
    """The scaled features of a fitted design as one array over supervised rows prepared by
    ``design_inputs``."""
    raw, fill, scale = raw_design_features(design["vocab"], design["drop_first"]), design["medians"], design["scale"]
    lags = {f"{a}_{i + 1}" for a in LAG_ARRAYS for i in range(LAGS)}
    start = next(i for i, (n, _) in enumerate(raw) if n in lags)
    single = [[scale_value(fill_value(c, fill.get(n)), *scale.get(n, (None, None))) for n, c in part] for part in (raw[:start], raw[start + len(lags):])]
    before, after = [[F.array(*part)] if part else [] for part in single]
    return F.concat(*before, *[_adjusted_lags(a, fill, scale) for a in LAG_ARRAYS], *after)


def apply_design(df: DataFrame, design: dict, keep=()) -> DataFrame:
    """``keep`` columns plus ``features``, the array of scaled design values."""
    return design_inputs(df).select(*keep, design_values(design).alias("features"))


def feature_design_matrix(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF,
                          scaler: str = "standard") -> DataFrame:
    """The scaled model design in long form: one row per origin row and feature."""
    sup = supervised_table(spark, data_dir)
    design = fit_design(training_rows(sup, cutoff), scaler)
    wide = apply_design(sup, design, KEYS)
    names = F.array(*[F.lit(n) for n in design["names"]])
    return wide.select(*KEYS, F.posexplode("features").alias("at", "value")) \
               .select(*KEYS, F.get(names, F.col("at")).alias("feature"), "value")


# ---- DuckDB statements ----

_W = "OVER (PARTITION BY store_nbr, family ORDER BY date)"


def _lag_list(col: str, cast: str) -> str:
    return "[" + ", ".join(f"CAST(lag({col}, {i}) {_W} AS {cast})" for i in range(1, LAGS + 1)) + "]"


SUPERVISED_SQL = f"""
WITH {PANEL_CTES},
oil_clean AS (SELECT date, CASE WHEN isnan(dcoilwtico) THEN NULL ELSE dcoilwtico END AS p FROM oil_prices),
oil_days AS (SELECT CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP),
                                               INTERVAL 1 DAY)) AS DATE) AS date FROM oil_prices),
oil AS (SELECT d.date, coalesce(last_value(c.p IGNORE NULLS) OVER (ORDER BY d.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                                (SELECT p FROM oil_clean WHERE p IS NOT NULL ORDER BY date LIMIT 1)) AS dcoilwtico
        FROM oil_days d LEFT JOIN oil_clean c USING (date)),
trans AS (SELECT DISTINCT * FROM store_transactions),
hol AS (SELECT date, type, locale, locale_name FROM (
          SELECT *, row_number() OVER (PARTITION BY date, locale ORDER BY _pos) AS _rn
          FROM (SELECT *, row_number() OVER () AS _pos FROM holiday_events)) WHERE _rn = 1),
narrow AS (
  SELECT p.store_nbr, p.family, p.date, p.sales, p.onpromotion, t.transactions, o.dcoilwtico
  FROM panel p LEFT JOIN trans t ON p.date = t.date AND p.store_nbr = t.store_nbr
  LEFT JOIN oil o ON p.date = o.date
),
framed AS (
  SELECT store_nbr, family, date, onpromotion,
         {", ".join(f"CAST(lead(sales, {h - 1}) {_W} AS DOUBLE) AS multi_step_{h}" for h in range(1, HORIZON + 1))},
         {_lag_list('sales', 'DOUBLE')} AS sales_lags,
         {_lag_list('dcoilwtico', 'DOUBLE')} AS dcoilwtico_lags,
         {_lag_list('transactions', 'BIGINT')} AS transactions_lags,
         CAST(row_number() {_W} - 1 AS INTEGER) AS trend
  FROM narrow
)
SELECT f.store_nbr, f.family, f.date, f.onpromotion, {", ".join(f"f.{t}" for t in TARGETS)},
       f.sales_lags, f.dcoilwtico_lags, f.transactions_lags,
       s.city, s.state, s.type AS store_type, s.cluster, h.type AS holiday_type, f.trend
FROM framed f
LEFT JOIN store_info s ON f.store_nbr = s.store_nbr
LEFT JOIN hol h ON f.date = h.date AND s.city = h.locale_name
WHERE {" AND ".join(f"f.{t} IS NOT NULL" for t in TARGETS)}
"""

IMPUTE_CATEGORICAL_CONSTANT_SQL = f"""
SELECT store_nbr, coalesce(family, '{MISSING_CATEGORY}') AS family, date,
       {", ".join(f"coalesce({c}, '{MISSING_CATEGORY}') AS {c}" for c in ["city", "state", "store_type", "holiday_type"])}
FROM ({SUPERVISED_SQL})
"""


def _numeric_sql_exprs() -> list[tuple[str, str]]:
    out = []
    for a in LAG_ARRAYS:
        out += [(f"{a}_{i}", f"CAST({a}[{i}] AS DOUBLE)") for i in range(1, LAGS + 1)]
    return out + [("onpromotion", "CAST(onpromotion AS DOUBLE)"), ("cluster", "CAST(cluster AS DOUBLE)")]


def _scaled_sql(kind: str | None, cutoff: str = DEFAULT_CUTOFF) -> str:
    feats = _numeric_sql_exprs()
    med = ", ".join(f"median({e}) AS m_{n}" for n, e in feats)
    filled = {n: f"coalesce({e}, st.m_{n})" for n, e in feats}
    if kind is None:
        final = filled
        stats2 = ""
    else:
        if kind == "standard":
            agg = ", ".join(f"avg(f_{n}) AS c_{n}, stddev_pop(f_{n}) AS s_{n}" for n, _ in feats)
        else:
            agg = ", ".join(f"min(f_{n}) AS c_{n}, max(f_{n}) - min(f_{n}) AS s_{n}" for n, _ in feats)
        stats2 = f", st2 AS (SELECT {agg} FROM imp WHERE date < DATE '{cutoff}')"
        final = {n: f"CASE WHEN st2.s_{n} IS NULL OR st2.s_{n} = 0 THEN f_{n} - st2.c_{n} "
                    f"ELSE (f_{n} - st2.c_{n}) / st2.s_{n} END" for n, _ in feats}

    def arrays(src):
        parts = []
        for a in LAG_ARRAYS:
            parts.append("[" + ", ".join(src[f"{a}_{i}"] for i in range(1, LAGS + 1)) + f"] AS {a}")
        return ", ".join(parts + [f"{src['onpromotion']} AS onpromotion", f"{src['cluster']} AS cluster"])
    imp_cols = ", ".join(f"{filled[n]} AS f_{n}" for n, _ in feats)
    if kind is None:
        return f"""
WITH sup AS ({SUPERVISED_SQL}),
st AS (SELECT {med} FROM sup WHERE date < DATE '{cutoff}')
SELECT store_nbr, family, date, {arrays(filled)} FROM sup, st
"""
    return f"""
WITH sup AS ({SUPERVISED_SQL}),
st AS (SELECT {med} FROM sup WHERE date < DATE '{cutoff}'),
imp AS (SELECT store_nbr, family, date, {imp_cols} FROM sup, st){stats2}
SELECT store_nbr, family, date, {arrays(final)} FROM imp, st2
"""


MEDIAN_IMPUTE_SQL = _scaled_sql(None)
STANDARDIZE_SQL = _scaled_sql("standard")
MIN_MAX_SCALE_SQL = _scaled_sql("minmax")

GROUP_MEDIAN_IMPUTE_SQL = f"""
WITH {PANEL_CTES},
rows AS (
  SELECT p.store_nbr, p.family, p.date, t.transactions
  FROM panel p LEFT JOIN (SELECT DISTINCT * FROM store_transactions) t
    ON p.date = t.date AND p.store_nbr = t.store_nbr
),
per_store AS (SELECT store_nbr, median(transactions) AS m FROM rows WHERE date < DATE '{DEFAULT_CUTOFF}' GROUP BY ALL),
overall AS (SELECT median(transactions) AS m FROM rows WHERE date < DATE '{DEFAULT_CUTOFF}')
SELECT r.store_nbr, r.family, r.date,
       CAST(coalesce(r.transactions, s.m, (SELECT m FROM overall)) AS DOUBLE) AS transactions
FROM rows r LEFT JOIN per_store s ON r.store_nbr = s.store_nbr
"""
