"""Table input and output.

Inputs are read with declared schemas, never inferred.  Outputs that must be replaced
atomically are kept as ``SnapshotTable``s: every write lands in a new numbered folder and
readers see the newest committed one, so a failed write leaves the previous table readable
and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.sources.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a table in ``fmt`` (parquet or headered csv) with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return reader.option("header", "true").option("mode", "FAILFAST").csv(path)
    return reader.format(fmt).load(path)


def read_input(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw input ``name`` from ``data_dir`` with its declared schema."""
    return read_table(spark, f"{data_dir.rstrip('/')}/{name}.{fmt}", INPUT_SCHEMAS[name], fmt)


def read_inputs(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    names = list(names or INPUT_SCHEMAS)
    return {n: read_input(spark, data_dir, n) for n in names}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Write ``df`` to a new folder; an existing folder is never replaced or deleted.

    Outputs that a rerun must replace are kept as ``SnapshotTable``s instead.
    """
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


class SnapshotTable:
    """A Parquet table replaced by whole committed snapshots.

    Snapshot folders are named ``v=<number>-<attempt>``; Spark's committer writes
    ``_SUCCESS`` last, so only complete snapshots are ever read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _committed(self) -> list[tuple[int, str]]:
        fs, root = _fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith("v="):
                continue
            if not fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), "_SUCCESS")):
                continue
            number = int(name[2:].split("-", 1)[0])
            found.append((number, f"{self.path}/{name}"))
        return sorted(found)

    def version(self) -> int | None:
        committed = self._committed()
        return committed[-1][0] if committed else None

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest committed snapshot, or the newest one numbered below ``before``."""
        committed = [c for c in self._committed() if before is None or c[0] < before]
        if not committed:
            return None
        return self.spark.read.parquet(committed[-1][1])

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Commit ``df`` as snapshot ``version`` (default: one above the newest)."""
        if version is None:
            current = self.version()
            version = 0 if current is None else current + 1
        df.write.mode("errorifexists").parquet(f"{self.path}/v={version:012d}-{uuid.uuid4().hex[:8]}")
        return version


class MonthlySnapshots(SnapshotTable):
    """A ``SnapshotTable`` whose snapshots hold only the months of ``date`` that they replace.

    Readers take every month from the newest committed snapshot that has it, so an update of a
    few months doesn't write the others again.
    """

    def __init__(self, spark: SparkSession, path: str, date: str = "date"):
        super().__init__(spark, path)
        self.month = F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("none"))

    def months_of(self, rows: DataFrame) -> list[str]:
        return [r["month"] for r in rows.select(self.month.alias("month")).distinct().collect()]

    def read(self, before: int | None = None, months: list[str] | None = None) -> DataFrame | None:
        """All months, or those of ``months``, as of the newest snapshot or the newest one numbered
        below ``before``; None without any."""
        newest: dict[str, str] = {}
        for number, path in self._committed():
            if before is None or number < before:
                fs, folder = _fs(self.spark, path)
                names = [status.getPath().getName() for status in fs.listStatus(folder)]
                newest |= {name: f"{path}/{name}" for name in names if name.startswith("month=")}
        wanted = sorted(newest) if months is None else [f"month={m}" for m in months if f"month={m}" in newest]
        return self.spark.read.parquet(*[newest[name] for name in wanted]) if wanted else None

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Commit ``df``, the whole rows of some months, as snapshot ``version``."""
        if version is None:
            version = (self.version() if self.version() is not None else -1) + 1
        path = f"{self.path}/v={version:012d}-{uuid.uuid4().hex[:8]}"
        df.withColumn("month", self.month).write.mode("errorifexists").partitionBy("month").parquet(path)
        return version
