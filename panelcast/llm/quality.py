"""Quality selection by importance resampling.

Two generative models of hashed word runs, one of good example texts and one of the whole
corpus, give each document an importance weight: how much likelier its words are as good
text.  Gumbel top-k then samples by these weights without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.shingles import runs
from panelcast.llm.tables import BROADCAST_BYTES, kept, read_corpus, small_side

REPEAT = 0  # stands for any word that follows itself
# Features are counted in parts of 2**32 hash values, one for so many characters of text.
PART_CHARS = 2**22
# Log ratios above this say little: they differ between samples of good texts alone.
DECISIVE = -1.5
LEAST_COUNT = float(np.exp(-DECISIVE)) - 1  # with fewer occurrences no log ratio is decisive


def features(text: str | None, parts: int) -> np.ndarray:
    """Hashes of a text's words and word pairs, the part above the lower 32 bits; all repeats
    of a word in a row are one pair."""
    one, two = runs(text, 1, 2)
    pairs = ~two  # apart from the words, also where a single word is its own pair
    if len(one) > 1:
        pairs[one[1:] == one[:-1]] = REPEAT
    every, low = np.concatenate([one, pairs]), np.uint64(32)
    return (((every >> low) % np.uint64(parts) << low) | (every & np.uint64(2**32 - 1))).astype(np.int64)


def parts_for(rows: DataFrame) -> int:
    """The number of parts for the ``text`` of ``rows``: it grows with the corpus, so features
    stay apart and a part stays small."""
    return int(rows.agg(F.sum(F.char_length("text"))).first()[0] or 0) // PART_CHARS + 1


def feature_counts(rows: DataFrame, parts: int) -> DataFrame:
    """(feature, n, n_good): how often each feature occurs in all texts and in the good ones.

    ``rows`` has text and good.  Features that are too rare to be decisive are left out; rows
    without a feature have the totals of a part.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [features(t.as_py(), parts) for t in batch.column("text")]
            good = np.repeat(batch.column("good").to_numpy(zero_copy_only=False).astype(bool), [len(f) for f in texts])
            every = np.concatenate([np.empty(0, np.int64), *texts])
            found, n = np.unique(every, return_counts=True)
            n_good = np.zeros(len(found), np.int64)
            own, own_n = np.unique(every[good], return_counts=True)
            n_good[np.searchsorted(found, own)] = own_n
            used, starts = np.unique(found >> 32, return_index=True)
            packed = [pa.array([part.tobytes() for part in np.split(column.astype(np.uint32), starts[1:])][:len(used)], pa.binary())
                      for column in (found & (2**32 - 1), n, n_good)]
            yield pa.RecordBatch.from_arrays([pa.array(used), *packed], ["part", "low", "n", "n_good"])

    def add(table: pa.Table) -> pa.Table:
        low, n, n_good = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint32) for c in ("low", "n", "n_good"))
        found, at = np.unique(low, return_inverse=True)
        n, n_good = (np.bincount(at, weights=c).astype(np.int64) for c in (n, n_good))
        often = n > LEAST_COUNT
        feature = (table["part"][0].as_py() << 32) + found[often].astype(np.int64)
        return pa.table({"feature": pa.concat_arrays([pa.array(feature), pa.nulls(1, pa.int64())]),
                         "n": np.append(n[often], n.sum()), "n_good": np.append(n_good[often], n_good.sum())})

    packed = rows.select("text", "good").mapInArrow(count, "part long, low binary, n binary, n_good binary")
    return packed.groupBy("part").applyInArrow(add, "feature long, n long, n_good long")


def decisive(counts: DataFrame) -> DataFrame:
    """(feature, value): by how much the log of good over raw probability is below DECISIVE.
    Rare features stay near 0 by one expected count."""
    counts = kept(counts, "feature_counts")
    share = counts.where("feature is null").agg(F.sum("n_good") / F.sum("n")).first()[0] or 0.0
    value = F.log((F.col("n_good") + 1) / (F.col("n") * share + 1)) - DECISIVE
    return kept(counts.where("feature is not null").select("feature", value.alias("value")).where("value < 0"), "decisive")


def weighed(rows: DataFrame, values: DataFrame, parts: int, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``rows`` without text and with ``weight``: the sum of its features' ``values`` (feature,
    value) over the root of the text's length.  Texts without words weigh 0.

    Values of up to ``max_bytes`` are sent to every task; more are joined by feature.
    """
    if values.count() * 16 > max_bytes:
        return _weighed_by_join(rows, values, parts)
    table = values.orderBy("feature").toArrow()
    table = rows.sparkSession.sparkContext.broadcast((np.append(table["feature"].to_numpy(), 2**63 - 1), np.append(table["value"].to_numpy(), 0.0)))
    kept_columns = [c for c in rows.columns if c != "text"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, value = table.value
        for batch in batches:
            weights = []
            for text in batch.column("text"):
                own = features(text.as_py(), parts)
                at = np.searchsorted(known, own)
                weights.append(float(value[at[known[at] == own]].sum()) / (len(own) + 1) ** 0.5)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept_columns], pa.array(weights, pa.float64())], [*kept_columns, "weight"])

    schema = rows.drop("text").schema.add("weight", "double")
    return rows.mapInArrow(weigh, schema)


def _weighed_by_join(rows: DataFrame, values: DataFrame, parts: int) -> DataFrame:
    def list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(t.as_py(), parts) for t in batch.column("text")], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("text_hash"), found], ["text_hash", "features"])

    texts = rows.select("text_hash", "text").mapInArrow(list_features, "text_hash long, features array<long>").dropDuplicates(["text_hash"])
    each = texts.select("text_hash", F.size("features").alias("size"), F.explode("features").alias("feature")).join(values, "feature")
    sums = each.groupBy("text_hash").agg((F.sum("value") / F.sqrt(F.first("size") + 1)).alias("weight"))
    found = rows.drop("text").join(sums, "text_hash", "left")
    return found.select(*[c for c in rows.columns if c != "text"], F.coalesce("weight", F.lit(0.0)).alias("weight"))


def gumbel_top(scored: DataFrame, k: int, score: str = "score", bins: int = 65_536) -> DataFrame:
    """The ``k`` rows of ``scored`` with the highest score, ties broken by ``tie``.

    The k-th score's bin is found from counts per bin; only the rows in that bin are ordered.
    """
    low, high = scored.agg(F.min(score), F.max(score)).first()
    if low is None or k <= 0:
        return scored.limit(0)
    place = F.floor((F.col(score) - low) / max(high - low, 1e-12) * (bins - 1)).cast("int")
    counts = scored.groupBy(place.alias("bin")).count().orderBy(F.desc("bin")).collect()  # at most ``bins`` rows
    above = 0
    for row in counts:
        if above + row["count"] >= k:
            break
        above += row["count"]
    else:
        return scored
    order = Window.partitionBy("bin").orderBy(F.desc(score), "tie")
    edge = scored.withColumn("bin", place).where(F.col("bin") == row["bin"]).withColumn("n", F.row_number().over(order))
    return scored.where(place > row["bin"]).union(edge.where(F.col("n") <= k - above).drop("bin", "n"))


def selected(docs: DataFrame, good: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep_good: float = 0.995,
             temperature: float = 0.02, seed: int = 3) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, weight and keep.

    ``good`` (doc_id) names example documents in ``docs``; a fifth of them is held out of the
    model.  The sample is as large as the number of documents whose weight passes the level
    that ``keep_good`` of the held-out examples reach.  ``temperature`` scales the Gumbel
    noise: near 0 the heaviest documents are taken, at 1 the draw follows the weights.
    Without examples all documents stay.  Null and blank texts weigh 0 and stay, like good
    ones; rows that repeat an id and text stay or go together, up to ties at the last place.
    """
    marks = kept(good.select(F.col(good.columns[0]).alias("good_id")).where("good_id is not null").distinct(), "good")
    texts = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    rows = texts.join(small_side(marks, 16), F.col("doc_id") == F.col("good_id"), "left")
    held_out = F.col("good_id").isNotNull() & (F.pmod(F.xxhash64("good_id"), F.lit(5)) == 0)
    rows = rows.select("doc_id", "text_hash", held_out.alias("held_out"), (F.col("good_id").isNotNull() & ~held_out).alias("good"), "text")
    parts = parts_for(texts)
    weights = kept(weighed(rows, decisive(feature_counts(rows, parts)), parts), "weights")
    level = weights.where("held_out").agg(F.percentile_approx("weight", F.lit(1 - keep_good), F.lit(10_000))).first()[0]
    if level is None:
        return weights.select("doc_id", "text_hash", "weight", F.lit(True).alias("keep"))
    noise = _gumbel(F.xxhash64(F.lit(seed), "doc_id", "text_hash")) * temperature
    scored = weights.select("doc_id", "text_hash", "weight", (F.col("weight") + noise).alias("score"),
                            F.monotonically_increasing_id().alias("tie"))
    scored = kept(scored, "scores")
    top = gumbel_top(scored, scored.where(F.col("weight") >= level).count())
    return scored.join(top.select("tie", F.lit(True).alias("keep")), "tie", "left").select("doc_id", "text_hash", "weight", F.coalesce("keep", F.lit(False)).alias("keep"))


def _gumbel(hashed: Column) -> Column:
    """Standard Gumbel noise from a 64-bit hash."""
    uniform = (F.shiftrightunsigned(hashed, 12).cast("double") + 0.5) / 2.0**52
    return -F.log(-F.log(uniform))


def without_rejected(docs: DataFrame, good: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` without documents that the sample leaves out, all columns unchanged."""
    bad = selected(docs, good, id_column, text_column, **options).where("not keep")
    bad = kept(bad.select(F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash")).distinct(), "rejected")
    same = docs[id_column].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs[text_column]) == bad["bad_hash"])
    return docs.join(bad, same, "left_anti")


def good_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id) of the documents labelled as good and harmless."""
    return read_corpus(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's importance weight and whether the sample of good text keeps it."""
    found = selected(read_corpus(spark, data_dir, "documents"), good_examples(spark, data_dir))
    return found.select("doc_id", "weight", "keep")
