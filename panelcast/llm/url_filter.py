"""Allow and block decisions for URLs: listed rules first, then a classifier of their spelling.

The classifier is a logistic regression on hashed character n-grams of host and path.  It
learns from a small table of labelled URLs and so also judges hosts that no rule lists.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.spans import let
from panelcast.llm.tables import read_corpus

# (verdict, rule): a host, which stands for its subdomains too, and the start of a path.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
LABELLED_URLS = Path(__file__).with_name("labelled_urls.csv")
HASHED_FEATURES = 2**16
GRAM_LENGTHS = (3, 4, 5)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substring_index(F.regexp_replace(url, r"(?s)^.*?://", "\u0000"), "\u0000", -1))
    after = F.coalesce(after, F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (verdict, rule) that fits, as (length, rule, verdict), or null."""
    fitting = []
    for verdict, rule in rules:
        site, _, start = rule.partition("/")
        fits = ((host == site) | F.endswith(host, F.lit(f".{site}"))) & F.startswith(path, F.lit(f"/{start}"))
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<length: int, rule: string, verdict: string>")


def _grams(text: Column, side: str) -> Column:
    """Character n-grams of ``text`` with marked ends; ``side`` keeps hosts and paths apart."""
    def of_length(letters: Column, n: int) -> Column:
        places = F.when(F.size(letters) >= n, F.sequence(F.lit(0), F.size(letters) - n)).otherwise(F.expr("cast(array() as array<int>)"))
        return F.transform(places, lambda at: F.concat(F.lit(side), *[F.get(letters, at + i) for i in range(n)]))

    return let(F.split(F.concat(F.lit("^"), F.lower(text), F.lit("$")), ""), lambda letters: F.concat(*[of_length(letters, n) for n in GRAM_LENGTHS]))


def _with_features(urls: DataFrame) -> DataFrame:
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=HASHED_FEATURES, binary=True)
    return hashed.transform(urls.withColumn("grams", F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p"))))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The library's own labelled URLs (url, verdict)."""
    lines = [line.split(",") for line in LABELLED_URLS.read_text().split()[1:]]
    return spark.createDataFrame(lines, "url string, verdict string")


def fit_url_classifier(labelled: DataFrame, strength: float = 0.001, most_rows: int = 100_000) -> LogisticRegressionModel | None:
    """A classifier fitted on ``labelled`` (url, verdict), verdict being allow or block.

    Both verdicts weigh the same.  ``most_rows`` bounds the sample used, chosen by the URLs'
    hashes.  Other verdicts are ignored; if one of the two is missing there is nothing to
    learn, and the result is None.
    """
    host, path = url_parts(F.col("url"))
    rows = labelled.where(F.col("verdict").isin("allow", "block")).select("url", host.alias("host"), path.alias("path"), (F.col("verdict") == "block").cast("double").alias("label"))
    rows = rows.orderBy(F.xxhash64("url"), "label").limit(most_rows).coalesce(1)
    counts = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    weight = F.when(F.col("label") == 1, 0.5 / counts[1.0]).otherwise(0.5 / counts[0.0]) * sum(counts.values())
    rows = _with_features(rows).select("features", "label", weight.alias("weight")).cache()
    model = LogisticRegression(regParam=strength, weightCol="weight", standardization=False).fit(rows)
    rows.unpersist()
    return model


def judged(urls: DataFrame, rules: list[tuple[str, str]], model: LogisticRegressionModel | None, url_column: str = "url", block_from: float = 0.7) -> DataFrame:
    """``urls`` with host, path, rule and verdict (allow or block); columns of these names are replaced.

    The longest rule that fits a URL decides; ``rule`` is null where the model does, which
    blocks from a probability of ``block_from``.  A null URL or one without ``://`` has an
    empty host and path, fits no rule and is allowed, as is every URL without a rule if there
    is no model.  Repeated rows stay.
    """
    host, path = url_parts(F.col(url_column))
    keep = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    rows = urls.select(F.struct(*keep).alias("row"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit("allow")
    if model is not None:
        rows = model.transform(_with_features(rows))
        verdict = F.when((F.col("host") != "") & (vector_to_array("probability")[1] >= block_from), "block").otherwise("allow")
    return rows.select("row.*", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", verdict).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of each page may be used."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return judged(pages, RULES, fit_url_classifier(labelled_urls(spark))).drop("url")
