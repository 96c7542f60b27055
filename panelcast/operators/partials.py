"""Partial results of partitions, merged on the executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED = "key int, i int, values array<double>"


def added_up(parts: DataFrame, add=np.add) -> DataFrame:
    """``parts`` (key, i, values) with the arrays of equal key and i joined by ``add``, by default
    added up element by element.

    Partial results of a partition travel as few long rows, spread over all tasks by key and i;
    a task streams through its rows and holds one sum for each.
    """
    def join(batches):
        sums: dict = {}
        for batch in batches:
            for key, i, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                values = values.values.to_numpy()
                sums[key, i] = add(sums[key, i], values) if (key, i) in sums else values
        yield packed(sums)

    return parts.repartition("key", "i").mapInArrow(join, PACKED)


def packed(sums: dict) -> pa.RecordBatch:
    """{(key, i): vector} as rows of ``PACKED``."""
    return pa.RecordBatch.from_arrays([
        pa.array([key for key, _ in sums], pa.int32()), pa.array([i for _, i in sums], pa.int32()),
        pa.array(list(sums.values()), pa.list_(pa.float64()))], ["key", "i", "values"])


def numbers(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A column of equally long arrays as a float matrix; null is NaN."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).astype("float64").reshape(batch.num_rows, -1)
