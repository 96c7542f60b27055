"""Benchmark decontamination: a broadcast set of word runs of the test items, looked up while
scanning training texts, then confirmed on whole windows."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import kept, read_corpus

WINDOW = 13
CHUNK = 4096
# Hashes broadcast at once; a larger benchmark is looked up in several passes.
HASHES_PER_PASS = 8_000_000
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, A-Z in lower case; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, NOT_WORD), lambda w: w != "")


def item_windows(benchmark: DataFrame, id_column: str, text_column: str, window: int) -> DataFrame:
    """(item_id, length, window): every run of ``window`` words of each item; a shorter item is one."""
    items = benchmark.select(F.col(id_column).alias("item_id"), words(F.col(text_column)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (items.select("item_id", length.alias("length"), "words", F.explode(starts).alias("at"))
            .select("item_id", "length", F.concat_ws(" ", F.slice("words", F.col("at"), F.col("length"))).alias("window")).distinct())


def hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, length, item_id) of every window of an item in ``docs``.

    A window of n words always holds one aligned run of (n + 1) // 2 words, so only the
    aligned runs' hashes are looked up in the broadcast set.  Windows around a found run are
    then compared as text.  Texts are scanned in chunks, which bounds a row's size.
    """
    found = None
    for row in windows.select("length").distinct().collect():  # at most WINDOW lengths
        length = row["length"]
        step = (length + 1) // 2
        own = windows.where(F.col("length") == length)
        halves = F.transform(F.sequence(F.lit(1), F.lit(length - step + 1)), lambda at: F.xxhash64(F.slice(F.split("window", " "), at, F.lit(step))))
        hashes = kept(own.select(F.explode(halves).alias("hash")).distinct(), "hashes")
        passes = -(-hashes.count() // HASHES_PER_PASS)
        chunks = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(CHUNK * step)), lambda at: F.struct(
            at.alias("first"), F.slice("words", at + 1, F.lit(CHUNK * step + length)).alias("words")))
        parts = docs.select("doc_id", "text_hash", F.explode(chunks).alias("chunk")).select("doc_id", "text_hash", "chunk.*")
        runs = F.transform(F.sequence(F.lit(0), F.size("words") - step, F.lit(step)), lambda at: F.struct(
            F.xxhash64(F.slice("words", at + 1, F.lit(step))).alias("hash"), (F.col("first") + at).alias("at"),
            F.slice("words", F.greatest(at + 1 - (length - step), F.lit(1)), F.lit(2 * length - step)).alias("around"),
            F.least(at, F.lit(length - step)).alias("lead")))
        runs = parts.where(F.size("words") >= length).select("doc_id", "text_hash", F.explode(runs).alias("run")).select("doc_id", "text_hash", "run.*")
        for n in range(passes):
            some = hashes.where(F.pmod("hash", F.lit(passes)) == n)
            near = runs.join(F.broadcast(some), "hash", "left_semi")
            starts = F.transform(F.sequence(F.lit(0), F.col("lead")), lambda back: F.struct(
                (F.col("at") - back).alias("start"), F.concat_ws(" ", F.slice("around", F.col("lead") - back + 1, F.lit(length))).alias("window"),
                (F.size("around") - F.col("lead") + back).alias("left")))
            near = (near.select("doc_id", "text_hash", F.explode(starts).alias("s")).select("doc_id", "text_hash", "s.*")
                    .where(F.col("left") >= length).drop("left"))
            same = near.join(own, "window").select("doc_id", "text_hash", "start", "length", "item_id")
            found = same if found is None else found.union(same)
    return found


def _covered(spans: Column) -> Column:
    """Words inside any of the sorted (start, end) spans."""
    first = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, first, lambda a, s: F.struct(
        F.greatest(a["upto"], s["end"]).alias("upto"),
        (a["n"] + F.greatest(s["end"] - F.greatest(a["upto"], s["start"]), F.lit(0))).alias("n")), lambda a: a["n"])


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW,
                  least_share: float = 0.05) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, n_words, n_hit, items, spans, contaminated.

    ``items`` are the ids (as strings, sorted) of the items that share a window with the text
    and ``spans`` the (start, end) word ranges found; a document is contaminated when at
    least ``least_share`` of its words lie in them.  Texts without words and items without
    words match nothing; rows may repeat and ids may be null.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_hash"), words(F.col(text_column)).alias("words"))
    counts = texts.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"))
    windows = kept(item_windows(benchmark, item_column, item_text_column, window), "windows")
    found = hits(texts, windows)
    none = "cast(array() as array<struct<start: bigint, end: bigint>>)"
    if found is None:
        return counts.selectExpr("*", "0L as n_hit", "cast(array() as array<string>) as items", f"{none} as spans", "false as contaminated")
    span = F.struct(F.col("start").cast("long").alias("start"), (F.col("start") + F.col("length")).cast("long").alias("end"))
    found = found.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"), F.sort_array(F.collect_set(span)).alias("spans"))
    found = kept(found.withColumn("n_hit", _covered(F.col("spans"))), "hits")
    rows = counts.join(found, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.select("doc_id", "text_hash", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
                       F.coalesce("spans", F.expr(none)).alias("spans"),
                       ((n_hit > 0) & (n_hit * round(1 / least_share) >= F.col("n_words"))).alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` without contaminated documents, all columns unchanged."""
    bad = contamination(docs, benchmark, id_column, text_column, **options).where("contaminated")
    bad = kept(bad.select(F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash")).distinct(), "contaminated")
    same = docs[id_column].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs[text_column]) == bad["bad_hash"])
    return docs.join(bad, same, "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that lie in passages of benchmark items."""
    found = contamination(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
