"""Personal data in texts: exact formats, and boosted trees that judge wider candidates.

Four strict formats with their checks are always reported.  Two high-recall patterns propose
further spans; boosted trees trained on the strict findings, and on weakened forms of them,
decide by format and context which of these to add.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.spans import apart, digits, labelled, listed, of_kind, passes_luhn, with_matches
from panelcast.llm.tables import kept, read_corpus

KINDS = ["email", "ip", "card", "phone"]
# Look-behinds and possessive repeats keep the leftmost matches and linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATES = {
    "numbers": r"(?<![0-9A-Za-z+(])[+(]{0,2}[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+",
    "addresses": r"(?<![\w.%+-])[\w.%+-]++\x20?(?:@|[(\[{](?:at|AT)[)\]}])\x20?[\w-]++(?:\x20?(?:\.|[(\[{](?:dot|DOT)[)\]}])\x20?[\w-]++)*+",
}
CUES = r"(?i)(mail|phone|tel|call|fax|mobile|card|visa|contact|address|ssn|account|id|no)\W*$"


def _valid(spans: Column, kind: str) -> Column:
    def digit_count(value: Column) -> Column:
        return F.char_length(digits(value))

    checks = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: F.forall(F.split(s["value"], r"\."), lambda part: part.cast("double") <= 255),
        "card": lambda s: digit_count(s["value"]).between(16, 19) & passes_luhn(digits(s["value"])),
        "phone": lambda s: digit_count(s["value"]).between(8, 15),
    }
    return labelled(F.filter(spans, checks[kind]), kind)


def _features(spans: DataFrame) -> DataFrame:
    """Numbers that describe a span's format and what precedes it, in columns that begin with f_."""
    value, count = F.col("value"), lambda pattern: F.regexp_count("value", F.lit(pattern)).cast("double")
    columns = {
        "length": F.char_length(value).cast("double"), "digits": count("[0-9]"), "letters": count(r"[A-Za-z]"),
        "dots": count(r"\."), "dashes": count("-"), "blanks": count(r"\x20"), "brackets": count(r"[()\[\]{}]"), "slashes": count("/"),
        "groups": count("[0-9]+"), "longest": F.array_max(F.transform(F.regexp_extract_all("value", F.lit("[0-9]+"), F.lit(0)), F.char_length)),
        "at": value.rlike(r"@|[(\[{](?i:at)[)\]}]"), "plus": value.startswith("+"), "luhn": passes_luhn(digits(value)),
        "cue": F.col("before").rlike(CUES), "after_word": F.col("before").rlike(r"\w\x20?$"), "line_start": F.col("before").rlike(r"(^|\n)$"),
    }
    return spans.withColumns({f"f_{n}": F.coalesce(c.cast("double"), F.lit(0.0)) for n, c in columns.items()})


def _assembled(spans: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[c for c in spans.columns if c.startswith("f_")], outputCol="features").transform(spans)


def _weakened(value: Column) -> Column:
    """A found value written less strictly: no country code, masked at sign, spaced dots."""
    return F.when(value.contains("@"), F.replace(F.replace(value, F.lit("@"), F.lit(" (at) ")), F.lit("."), F.lit(" (dot) "))) \
            .otherwise(F.regexp_replace(value, r"^\+[0-9]+[\x20.-]*", ""))


def _examples(found: DataFrame) -> DataFrame:
    """Every strict finding and its weakened form (label 1) and every wider candidate (label 0).

    Examples with equal features are one row, with their number as ``n``.  A quarter of them is
    held out, with all copies of an example on the same side.
    """
    good = found.select(F.explode("base").alias("s")).select("s.value", "s.before")
    good = good.union(good.withColumn("value", _weakened(F.col("value")))).withColumn("label", F.lit(1.0))
    poor = found.select(F.explode("wide").alias("s")).select("s.value", "s.before", F.lit(0.0).alias("label"))
    rows = _features(good.union(poor)).withColumn("held_out", F.pmod(F.xxhash64("value", "before"), F.lit(4)) == 0).drop("value", "before")
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))


def _added(found: DataFrame, false_alarms: float) -> DataFrame | None:
    """(row, spans) of wider candidates that the trees accept, or None if there is nothing to learn from.

    The trees learn from all examples that are not held out, and the threshold lets
    ``false_alarms`` of all held-out negatives pass.
    """
    examples = kept(_examples(found), "examples")
    if examples.select("label", "held_out").distinct().count() < 4:
        return None
    examples = _assembled(examples)
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=5, weightCol="n").fit(examples.where("not held_out"))
    score = F.round(vector_to_array("probability")[1], 6).alias("score")  # so the percentile has few values to hold
    least = model.transform(examples.where("held_out and label = 0")).select(score, "n").agg(F.percentile("score", F.lit(1 - false_alarms), F.col("n"))).first()[0]
    wide = _assembled(_features(found.select("row", F.explode("wide").alias("s")).select("row", "s.*")))
    scored = model.transform(wide).select("row", "start", "end", "value", "before", score).where(F.col("score") > max(least, 0.5))
    n = F.char_length(digits(F.col("value")))
    kind = F.when(F.col("value").rlike(r"[@A-Za-z]"), "email").when(F.col("value").rlike(PATTERNS["ip"]), "ip").when(n >= 16, "card").otherwise("phone")
    return scored.groupBy("row").agg(F.collect_list(F.struct(kind.alias("kind"), "start", "end", "value", "before")).alias("more"))


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", false_alarms: float = 0.001) -> DataFrame:
    """(doc_id, base, spans) for each row of ``docs``.

    Both are array<struct<kind,start,end,value,before>> in code points, ordered by kind and
    start.  ``base`` has the strict findings, ``spans`` also those that the trees add.  Null
    and empty texts have none; ids may be null or repeat.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    found = with_matches(texts, "text", PATTERNS | CANDIDATES)
    base = F.concat(*[_valid(F.col(kind), kind) for kind in KINDS])
    found = found.select("doc_id", base.alias("base"), F.concat(*CANDIDATES).alias("wide"))
    found = kept(found.select("doc_id", "base", apart(F.col("wide"), F.col("base")).alias("wide"), F.monotonically_increasing_id().alias("row")), "personal")
    more = _added(found, false_alarms)
    if more is None:
        return found.select("doc_id", "base", F.col("base").alias("spans"))
    rows = found.select("row", "doc_id", "base").join(more, "row", "left")
    spans = F.concat("base", F.coalesce("more", F.expr("slice(base, 1, 0)")))
    in_order = F.flatten(F.array(*[F.sort_array(of_kind(spans, k)) for k in KINDS]))
    return rows.select("doc_id", "base", in_order.alias("spans"))


def redacted(text: Column, spans: Column, mark: str = "[{}]") -> Column:
    """``text`` with each span's value replaced by its kind in brackets."""
    head, tail = mark.split("{}")
    return F.aggregate(spans, text, lambda t, s: F.replace(t, s["value"], F.concat(F.lit(head), s["kind"], F.lit(tail))))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data(read_corpus(spark, data_dir, "documents"))
    counts = [F.size(of_kind(F.col("base"), k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
