"""Mixing sources to target weights: capped water-filling, then seeded repetitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import kept, read_corpus

RANGE_SHIFT = 50  # leaves 8192 ranges of a 63-bit place
WORD = r"[^\x20\x09-\x0D]+"


def target_sizes(sources: DataFrame, total: float, most_epochs: float = 2.0) -> DataFrame:
    """Adds ``target`` to ``sources`` (source, weight, source_size): one row per source.

    ``total`` is shared by weight.  A source stops at ``most_epochs`` times its size, and
    what it can't take is shared again by weight among the rest, until none is above.  That
    ends at one level of words per weight, which follows from running sums over the sources
    in the order in which they fill up.
    """
    full = F.col("source_size") * most_epochs
    fills = Window.partitionBy(F.lit(0)).orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(full).over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", (F.lit(float(total)) - before) / weight)
    level = F.max("level").over(Window.partitionBy(F.lit(0)))
    return levels.withColumn("target", F.least(full, level * F.col("weight"))).drop("level")


def plan(rows: DataFrame, weights: DataFrame, budget: float = 1.5, most_epochs: float = 2.0) -> DataFrame:
    """How often each source is taken, from ``rows`` (source, size, place).

    Every document is taken ``whole`` times; those placed before ``cut`` once more, and
    those at the cut by the fraction ``part``, so that each source meets its target.
    ``place`` is a seeded hash.  The cut is found in two steps, through sums over its
    leading 13 bits and then inside one such range, so a source of any size stays spread.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = kept(sizes.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named"), "sources")
    total = (sizes.agg(F.sum("source_size")).first()[0] or 0) * budget
    wanted = target_sizes(sizes, total, most_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(F.lit(0))
    wanted = kept(wanted.withColumn("whole", whole)
                  .withColumn("more", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))), "targets")

    by_source = Window.partitionBy("source")

    def reached(sums: DataFrame, key: str) -> DataFrame:
        """The first ``key`` of each source at which its running size passes ``more``."""
        upto = F.sum("size").over(by_source.orderBy(key))
        sums = sums.withColumn("before", upto - F.col("size")).where(F.col("before") + F.col("size") > F.col("more"))
        return sums.withColumn("first", F.min(key).over(by_source)).where(F.col("first") == F.col(key)).drop("first")

    named = wanted.select(F.col("source").alias("named"), "more")
    ranges = rows.groupBy("source", F.shiftright("place", RANGE_SHIFT).alias("range")).agg(F.sum("size").alias("size"))
    ranges = reached(ranges.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named"), "range")
    ranges = kept(ranges.select(F.col("source").alias("named"), "range", (F.col("more") - F.col("before")).alias("more")), "ranges")
    inside = F.col("source").eqNullSafe(F.col("named")) & (F.shiftright("place", RANGE_SHIFT) == F.col("range"))
    places = rows.join(ranges, inside).groupBy("source", "place").agg(F.sum("size").alias("size"), F.first("more").alias("more"))
    cuts = reached(places, "place").select(F.col("source").alias("named"), F.col("place").alias("cut"),
                                           ((F.col("more") - F.col("before")) / F.col("size")).alias("part"))
    return kept(wanted.join(cuts, F.col("source").eqNullSafe(F.col("named")), "left").drop("named", "more"), "plan")


def _mixed(docs: DataFrame, weights: DataFrame, id_column: str = "doc_id", text_column: str = "text",
           source_column: str = "source", budget: float = 1.5, most_epochs: float = 2.0, seed: int = 11) -> DataFrame:
    """(doc, mix): each row of ``docs`` as a struct, and how it is taken."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs[id_column], docs[text_column]), 1)
    size = F.coalesce(F.regexp_count(docs[text_column], F.lit(WORD)), F.lit(0)).cast("long")
    marked = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[source_column].alias("source"),
                         size.alias("size"), place.alias("place"))
    sources = plan(kept(marked.select("source", "size", "place"), "sizes"), weights, budget, most_epochs)
    sources = sources.select(F.col("source").alias("named"), "source_size", "target", "whole", "cut", "part")
    marked = marked.join(sources, F.col("source").eqNullSafe(F.col("named")), "left")
    more = F.coalesce((F.col("place") < F.col("cut")).cast("int"), F.lit(0))
    part = F.when(F.col("place") == F.col("cut"), F.col("part")).otherwise(F.lit(0.0))
    times = (F.coalesce("whole", F.lit(0)) + more).cast("int")
    return marked.select("doc", F.struct("size", "source_size", "target", times.alias("times"), part.alias("part")).alias("mix"))


def mixed(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """``docs`` with ``mix``: a struct of size, source_size, target, times and part.

    A document's size is its number of words.  It is taken ``times`` times whole and then by
    the fraction ``part`` of its words; only documents at a source's cut have a part.
    ``weights`` (source, weight) has a positive weight for each source; other sources, like
    texts without words, give nothing.  Null is a source of its own.  The choice depends on
    the seed, id and text alone, so reruns agree and rows that repeat both fare alike.
    ``mix`` replaces a column of that name.
    """
    rest = [F.col("doc")[c].alias(c) for c in docs.columns if c != "mix"]
    return _mixed(docs, weights, **options).select(*rest, "mix")


def cycled_weights(docs: DataFrame, source_column: str = "source", cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """(source, weight): the sources in code-point order, null last, weigh ``cycle`` in turn."""
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(cycle)))
    weight = F.get(F.array(*[F.lit(float(w)) for w in cycle]), place)
    return docs.select(F.col(source_column).alias("source")).distinct().select("source", weight.alias("weight"))


def repeated(docs: DataFrame, weights: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``.

    A last, partial repetition holds the first words of its text, with their spacing.
    """
    rows = _mixed(docs, weights, text_column=text_column, **options)
    words = F.round(F.col("mix")["size"] * F.col("mix")["part"]).cast("int")
    copies = F.concat(F.array_repeat(F.lit(False), F.col("mix")["times"]), F.array_repeat(F.lit(True), (words > 0).cast("int")))
    rows = rows.select("doc", words.alias("words"), F.explode(copies).alias("partial"))
    text = F.col("doc")[text_column]
    start = F.array_join(F.slice(F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"), F.lit(1), F.col("words")), "")
    return rows.select(*[(F.when(F.col("partial"), start).otherwise(text) if c == text_column else F.col("doc")[c]).alias(c)
                         for c in docs.columns])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "source")
    found = mixed(docs, cycled_weights(docs)).select("doc_id", "mix.*")
    taken = F.col("size") * F.col("times") + F.round(F.col("size") * F.col("part"))
    return found.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
