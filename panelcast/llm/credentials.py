"""Secrets in texts, judged by how many owners share them.

Three strict formats are always reported.  Any other long random-looking token is added when
only few owners have it: a key that many repositories copy is an example, not a secret.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.spans import apart, labelled, listed, of_kind, with_matches
from panelcast.llm.tables import kept, read_corpus

KINDS = ["assign", "access", "hex"]
PATTERNS = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?([A-Za-z0-9+/_.=-]++)",
    "access": r"AKIA[A-Z0-9]++",
    "hex": r"(?<![0-9a-f])[0-9a-f]{16,}+",
}
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}"


def _value(span: Column) -> Column:
    """The secret itself: what is assigned, or the whole match."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], PATTERNS["assign"], 1)).otherwise(span["value"])


def _base(assign: Column, access: Column, hexes: Column) -> Column:
    long_enough = F.filter(labelled(assign, "assign"), lambda s: F.char_length(_value(s)) >= 12)
    return F.concat(long_enough, labelled(F.filter(access, lambda s: F.char_length(s["value"]) >= 18), "access"), labelled(hexes, "hex"))


def _in_order(spans: Column) -> Column:
    """By start, then by kind as listed; spans of other kinds come last."""
    rank = lambda s: F.coalesce(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), F.lit(0))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("at"), F.when(rank(s) == 0, 9).otherwise(rank(s)).alias("rank"), s.alias("span")))
    return F.transform(F.sort_array(keyed), lambda k: k["span"])


def credentials(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", repository_column: str = "repository",
                owner_column: str = "owner", most_owners: int = 1, most_repositories: int = 3) -> DataFrame:
    """(doc_id, base, spans) for each row of ``docs``.

    ``base`` has the strict findings, ``spans`` also other tokens that are live-looking: mixed
    letters and digits, in at most ``most_repositories`` repositories of ``most_owners``
    owners.  Each is a struct of kind, start, end (code points), secret_hash, repositories,
    owners and live.  Null and empty texts have none; a null owner or repository counts as one.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"),
                        F.col(owner_column).cast("string").alias("owner"), F.col(repository_column).cast("string").alias("repository"))
    found = with_matches(texts, "text", PATTERNS | {"token": CANDIDATE})
    found = found.select("doc_id", "owner", "repository", _base(F.col("assign"), F.col("access"), F.col("hex")).alias("base"), "token")
    mixed = F.filter("token", lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]"))
    spans = F.concat(F.transform("base", lambda s: F.struct(F.lit(True).alias("strict"), s.alias("s"))),
                     F.transform(labelled(apart(mixed, F.col("base")), "token"), lambda s: F.struct(F.lit(False).alias("strict"), s.alias("s"))))
    hashed = F.transform(spans, lambda x: F.struct(x["s"]["kind"].alias("kind"), x["s"]["start"].alias("start"), x["s"]["end"].alias("end"),
                                                   F.sha2(_value(x["s"]), 256).alias("secret_hash"), x["strict"].alias("strict")))
    found = kept(found.select("doc_id", "owner", "repository", hashed.alias("spans"), F.monotonically_increasing_id().alias("row")), "credentials")

    each = found.select("row", "owner", "repository", F.explode("spans").alias("s")).select("row", "owner", "repository", "s.*")
    one = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    places = each.select("secret_hash", one("owner"), one("repository")).distinct()
    by_owner = places.groupBy("secret_hash", "owner").agg(F.count("*").alias("repositories"))
    usage = kept(by_owner.groupBy("secret_hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners")), "usage")
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    judged = each.join(usage, "secret_hash").withColumn("live", live).where("strict or live")
    span = F.struct("kind", "start", "end", "secret_hash", "repositories", "owners", "live", "strict")
    judged = judged.groupBy("row").agg(_in_order(F.collect_list(span)).alias("spans"))
    none = F.expr("cast(array() as array<struct<kind: string, start: bigint, end: bigint, secret_hash: string,"
                  " repositories: bigint, owners: bigint, live: boolean, strict: boolean>>)")
    rows = found.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))
    return rows.select("doc_id", F.filter("spans", lambda s: s["strict"]).alias("base"), "spans")


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of secrets in every document; a source owns its documents, and
    those of one language are a repository."""
    docs = read_corpus(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", F.col("source").alias("owner"), F.concat_ws("/", "source", "lang").alias("repository"))
    found = credentials(docs)
    counts = [F.size(of_kind(F.col("base"), k)).cast("long").alias(f"n_{k}") for k in KINDS]
    live = F.size(F.filter("spans", lambda s: s["live"])).cast("long")
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), live.alias("n_live"))
