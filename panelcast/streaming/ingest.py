"""Streaming ingest of sales deliveries into a current-sales table and daily totals.

Deliveries land as Parquet files in a folder.  ``readStream`` picks them up with the
declared schema; every micro-batch is merged into the current-sales table by
``foreachBatch``.  The table is kept as ``MonthlySnapshots`` whose snapshot number is the batch
id and which are built from those before, so a batch replayed after a restart rebuilds the
same snapshot: no delivery is lost or applied twice, and progress lives in the stream's
checkpoint.  A batch writes only the months it has deliveries for.  Lateness never drops a row: the merge keeps, per (store, family,
day), the row with the greatest ``loaded_at`` and then ``id``, whatever the arrival order.

Daily totals are kept the same way: a batch recomputes the totals of the dates it touched
from the new current table and replaces those dates in the totals snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.repair import current_sales, merge_latest
from panelcast.sources import MonthlySnapshots, SnapshotTable
from panelcast.sources.schemas import STORE_SALES
from panelcast.spec import SALES


def sales_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Deliveries in ``landing`` (searched recursively) as a stream with the declared schema."""
    return (spark.readStream.schema(STORE_SALES)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def daily_totals(current: DataFrame) -> DataFrame:
    """(date, series, total_sales) of current rows: series delivered and their summed sales."""
    return current.groupBy("date").agg(F.count(F.lit(1)).cast("long").alias("series"),
                                       F.sum("sales").cast("double").alias("total_sales"))


@dataclass
class CurrentSalesSink:
    """``foreachBatch`` target keeping the current-sales and daily-totals snapshot tables."""

    spark: SparkSession
    table_path: str
    totals_path: str | None = None

    def __post_init__(self):
        self.table = MonthlySnapshots(self.spark, self.table_path)
        self.totals = SnapshotTable(self.spark, self.totals_path) if self.totals_path else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*STORE_SALES.fieldNames())
        months = self.table.months_of(batch)
        previous = self.table.read(before=batch_id, months=months)
        merged = current_sales(batch, SALES) if previous is None else merge_latest(previous, batch, SALES.row_key())
        self.table.write(merged, version=batch_id)
        if self.totals is not None:
            self._update_totals(batch, batch_id, months)

    def _update_totals(self, batch: DataFrame, batch_id: int, months: list[str]) -> None:
        current = self.table.read(before=batch_id + 1, months=months)
        changed = batch.select("date").distinct()
        fresh = daily_totals(current.join(changed, "date", "left_semi"))
        previous = self.totals.read(before=batch_id)
        if previous is None:
            totals = fresh
        else:
            kept = previous.join(changed, "date", "left_anti")
            totals = kept.unionByName(fresh)
        self.totals.write(totals.coalesce(max(1, self.spark.sparkContext.defaultParallelism)), version=batch_id)


def run_ingest(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
               totals_path: str | None = None, max_files_per_trigger: int = 1,
               available_now: bool = True, max_batches: int | None = None):
    """Start (or resume from ``checkpoint``) the ingest stream.

    With ``available_now`` the query processes every delivery present and stops;
    ``max_batches`` stops it earlier (after at least that many batches), as an operator
    would stop a running job.  Returns the stopped or finished streaming query.
    """
    sink = CurrentSalesSink(spark, table_path, totals_path)
    writer = sales_stream(spark, landing, max_files_per_trigger).writeStream \
        .foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if max_batches is None:
        query.awaitTermination()
        return query
    while query.isActive:
        progress = query.recentProgress
        if len([p for p in progress if p.get("numInputRows", 0) > 0]) >= max_batches:
            query.stop()
            break
        query.awaitTermination(1)
    return query


def current_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    return MonthlySnapshots(spark, table_path).read()


def totals_table(spark: SparkSession, totals_path: str) -> DataFrame | None:
    return SnapshotTable(spark, totals_path).read()
