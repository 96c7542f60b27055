"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes (spark, docs, data folder) and works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import contamination, mixing, near_copies, quality, tokens
from panelcast.llm.tables import kept, read_corpus
from panelcast.session import job_folder


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that importance resampling leaves out."""
    return quality.without_rejected(docs, quality.good_examples(spark, data_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return contamination.without_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and samples documents so that the sources meet their target weights."""
    return mixing.repeated(docs, mixing.cycled_weights(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes the mix as token files and summarises each document in them."""
    folder = job_folder(spark, "text/corpus-tokens")
    tokens.write_token_files(docs, folder, tokens.default_tokenizer())
    return tokens.token_summary(tokens.read_token_files(spark, folder))


STAGES = [
    ("quality classifier", select_quality),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each stage's result is stored."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
