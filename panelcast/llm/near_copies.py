"""Near copies of documents: a chosen-path similarity join over MinHash sketches.

Independent random trees branch documents by selected minimum hashes.  Documents that share
a node are compared once the node is small; larger nodes branch again.  Similar documents
follow the same path in at least one tree with high probability.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import similar
from panelcast.llm.shingles import MINHASHES, mixed
from panelcast.llm.tables import kept, read_corpus

TREES = 10


def tree_nodes(trees: int = TREES, seed: int = 7):
    """A function that gives a sketch's first-level nodes in ``trees`` random trees.

    Each root branches by one hash, and by a second one in a third of the trees.
    """
    draw = np.random.default_rng(seed)
    paths = [(tree, at) for tree in range(trees)
             for at in draw.choice(MINHASHES, 2 if tree % 3 == 0 else 1, replace=False)]
    salt = mixed(np.array([tree * MINHASHES + at + 1 for tree, at in paths], np.uint64))
    chosen = np.array([at for _, at in paths])
    return lambda hashes: mixed(hashes[chosen].astype(np.uint64) ^ salt)


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.75,
                words: int = 5, trees: int = TREES) -> DataFrame:
    """One row per row of ``docs``: its id, a fingerprint of its text, the size of its set of
    word runs, its group's smallest id, and whether it stays.

    Documents are linked when the Jaccard similarity of their sets reaches ``threshold``;
    groups are connected components.  Null and blank texts are linked with nothing and stay.
    Rows without an id take part but give no group its name; they go if a named document of
    their group stays.  Rows that repeat an id and text stay or go together.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.md5(F.coalesce(text_column, F.lit(""))).alias("item"),
                       F.col(text_column).alias("text"))
    texts = rows.select("item", "text")
    sketched = similar.sketches(texts, tree_nodes(trees), words)
    linked = similar.groups(texts, sketched, threshold, words)
    groups = kept(sketched.join(linked.withColumnRenamed("node", "item"), "item", "left").select(
        "item", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "item")).alias("root")), "groups")
    rows = rows.select("doc_id", "item").join(groups, "item")
    least = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    rows = rows.join(least, "root", "left")
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return rows.select("doc_id", "item", "n_shingles", component.alias("component_id"),
                       F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns unchanged."""
    found = near_copies(docs, id_column, text_column, **options).where("not kept")
    found = kept(found.select(F.col("doc_id").alias("copy_id"), F.col("item").alias("copy_item")).distinct(), "copies")
    same = docs[id_column].eqNullSafe(found["copy_id"]) & (F.md5(F.coalesce(docs[text_column], F.lit(""))) == found["copy_item"])
    return docs.join(found, same, "left_anti")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one that stays."""
    found = near_copies(read_corpus(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")
