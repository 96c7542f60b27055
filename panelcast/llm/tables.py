"""Intermediate tables of the text jobs: written to the cluster's shared folder and reread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import job_folder

# A side table is broadcast only up to this size; beyond it Spark joins by shuffling.
BROADCAST_BYTES = 64 * 1024 * 1024


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    This cuts the lineage, survives lost executors, and gives the planner a real size.
    """
    folder = job_folder(df.sparkSession, f"text/{name}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_side(table: DataFrame, row_bytes: int, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``table`` marked for broadcast if its rows fit ``max_bytes``, and as it is if not."""
    return F.broadcast(table) if table.count() * row_bytes <= max_bytes else table
