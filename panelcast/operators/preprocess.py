"""Fitted preprocessing: imputers, encoders and scalers whose statistics come from training rows.

Features are named scalar expressions over a row (an array position counts as its own
feature), so a table can keep lag arrays while every position is fitted separately.
Statistics are computed by Spark aggregates with partial aggregation and are small (one
value per feature or category); they are kept in plain dictionaries that ``pyspark.ml``
stages store as parameters, so a fitted design is saved with its model.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.partials import PACKED, added_up, packed

MISSING_CATEGORY = "no_holiday"


def array_features(col: str, length: int) -> list[tuple[str, Column]]:
    """``{col}_{i}`` for the 1-based positions of an array column."""
    return [(f"{col}_{i + 1}", F.col(col)[i].cast("double")) for i in range(length)]


def _long(df: DataFrame, features: list[tuple[str, Column]], by=()) -> DataFrame:
    """(by..., feature, value) for the non-null values of ``features``."""
    entries = F.array(*[F.struct(F.lit(n).alias("feature"), c.cast("double").alias("value"))
                        for n, c in features])
    return df.select(*by, F.inline(entries)).where(F.col("value").isNotNull() & ~F.isnan("value"))


def approx_medians(df: DataFrame, features, by=(), accuracy: int = 2_000) -> DataFrame:
    """(by..., feature, median): a present value within rank error n / accuracy of the middle."""
    return _long(df, features, by).groupBy(*by, "feature") \
        .agg(F.percentile_approx("value", 0.5, accuracy).alias("median"))


def exact_medians(df: DataFrame, features, by=()) -> DataFrame:
    """(by..., feature, median): the exact median of the non-null values of each feature.

    A task holds the distinct values of a group, so groups must be bounded, such as one store's
    days.  ``medians`` and ``nested_medians`` are for whole columns.
    """
    return _long(df, features, by).groupBy(*by, "feature").agg(F.median("value").alias("median"))


def approx_quantiles(df: DataFrame, exprs: dict, probs: dict, accuracy: int = 1_000,
                     chunk: int = 16) -> dict:
    """``percentile_approx`` of each named expression at its own probabilities.

    Features are aggregated ``chunk`` at a time: each quantile summary holds about
    ``accuracy`` entries per task, so bounding the summaries per job bounds task memory
    however many features there are.
    """
    names = list(exprs)
    out = {}
    for i in range(0, len(names), chunk):
        part = names[i:i + chunk]
        row = df.agg(*[F.percentile_approx(exprs[n], probs[n], accuracy).alias(f"q{j}")
                       for j, n in enumerate(part)]).first()
        out.update({n: row[f"q{j}"] for j, n in enumerate(part)})
    return out


def medians(df: DataFrame, features, exact: bool = True, accuracy: int = 2_000, values: Column | None = None) -> dict[str, float | None]:
    """Fill values per feature name; features without present values map to None.

    The approximate form is one quantile summary per feature (rank error at most
    n / accuracy); the exact form is that of ``nested_medians``.
    """
    if not exact:
        present = {n: F.when(~F.isnan(c.cast("double")), c.cast("double")) for n, c in features}
        return approx_quantiles(df, present, {n: 0.5 for n, _ in features}, accuracy)
    return nested_medians(df, features, F.lit(0), [0], values)[0]


def _array(features) -> Column:
    return F.array(*[c.cast("double") for _, c in features])


def nested_medians(df: DataFrame, features, block: Column, ends: list[int], values: Column | None = None) -> dict[int, dict[str, float | None]]:
    """For each number in ``ends`` the exact median of every feature over the rows whose integer
    ``block`` is no greater; None without present values.

    The two middle values are found by their bits: doubles become 64-bit integers of the same
    order, and each pass counts the next 16 bits of the values that share the leading bits of a
    median found so far.  A median is known once these values are all equal, mostly after two
    passes and always after four, whatever a column holds.  Values are counted once per block,
    however many of the nested sets hold it.

    ``values`` may hold all features as one array, if that is cheaper than their single expressions.
    """
    names, spark = [n for n, _ in features], df.sparkSession
    rows = df.select((_array(features) if values is None else values).alias("_x"), block.cast("int").alias("_block"))
    found = {(i, end, middle): (0, None) for i in range(len(names)) for end in ends for middle in (0, 1)}
    known: dict[tuple, float] = {}
    for shift in (48, 32, 16, 0):
        prefixes: dict[int, set] = {}
        for (i, _, _), (prefix, _) in found.items():
            prefixes.setdefault(i, set()).add(prefix)
        of_values = F.sum("n").alias("n"), F.min("least").alias("least"), F.max("greatest").alias("greatest")
        counts = rows.mapInArrow(_bit_counter(prefixes, shift), COUNTS).groupBy("feature", "prefix", "block", "bucket").agg(*of_values)
        wanted = spark.createDataFrame([(i, prefix, end, middle, rank) for (i, end, middle), (prefix, rank) in found.items()],
                                       "feature int, prefix long, end int, middle int, rank long")
        key = ["feature", "end", "middle"]
        counts = counts.join(F.broadcast(wanted), ["feature", "prefix"]).where(F.col("block") <= F.col("end"))
        counts = counts.groupBy(*key, "bucket").agg(*of_values, F.first("rank").alias("rank"))
        of_one = Window.partitionBy(*key)
        counts = counts.withColumn("rank", F.coalesce("rank", F.floor((F.sum("n").over(of_one) - 1 + F.col("middle")) / 2)))
        counts = counts.withColumn("before", F.sum("n").over(of_one.orderBy("bucket")) - F.col("n"))
        counts = counts.where((F.col("before") <= F.col("rank")) & (F.col("rank") < F.col("before") + F.col("n")))
        following = {}
        for r in counts.collect():  # at most two rows per feature and end
            one = r["feature"], r["end"], r["middle"]
            if r["least"] == r["greatest"]:
                known[one] = _from_ordered_bits(r["least"] + (1 << 63))
            else:
                following[one] = (found[one][0] << 16) | r["bucket"], r["rank"] - r["before"]
        found = following
        if not found:
            break
    return {end: {n: (known[i, end, 0] + known[i, end, 1]) / 2 if (i, end, 0) in known else None for i, n in enumerate(names)}
            for end in ends}


def cut_points(df: DataFrame, features, parts: int, bits: int = 24, values: Column | None = None) -> dict[str, list[float]]:
    """Values that cut each feature into about ``parts`` equally large parts, in one pass.

    Values are counted by their leading bits; 24 of them tell values apart that differ by
    one in 4,096, and all integers below 4,096.  Equal cut points are given once.
    """
    names = [n for n, _ in features]
    rows = df.select((_array(features) if values is None else values).alias("_x"), F.lit(0).alias("_block"))
    counts = rows.mapInArrow(_bit_counter({i: {0} for i in range(len(names))}, 64 - bits, bits), COUNTS)
    counts = counts.groupBy("feature", "bucket").agg(F.sum("n").alias("n"))
    of_one = Window.partitionBy("feature")
    upto, size = F.sum("n").over(of_one.orderBy("bucket")), F.sum("n").over(of_one)
    part = lambda n: F.floor(n * parts / size)
    cuts = counts.select("feature", "bucket", part(upto).alias("to"), part(upto - F.col("n")).alias("from"))
    found: dict[str, list[float]] = {n: [] for n in names}
    for row in cuts.where((F.col("to") > F.col("from")) & (F.col("to") < parts)).orderBy("feature", "bucket").collect():  # fewer than parts a feature
        found[names[row["feature"]]].append(_from_ordered_bits(row["bucket"] << 64 - bits))
    return found


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The rows of a batch's first column, arrays of equal length, as a float matrix; null is NaN."""
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).astype("float64", copy=False).reshape(batch.num_rows, -1)


def _from_ordered_bits(bits: int) -> float:
    bits = bits ^ (1 << 63) if bits >> 63 else bits ^ (2**64 - 1)
    return float(np.array([bits], np.uint64).view("float64")[0])


ROWS_TOGETHER = 32_768
COUNTS = "feature int, prefix long, block int, bucket int, n long, least long, greatest long"


def _together(batches):
    """The rows and blocks of several batches at a time."""
    held, n = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append((_matrix(batch), batch.column(1).to_numpy()))
            n += batch.num_rows
        if n >= ROWS_TOGETHER:
            yield tuple(np.concatenate(parts) for parts in zip(*held))
            held, n = [], 0
    if held:
        yield tuple(np.concatenate(parts) for parts in zip(*held))


def _bit_counter(prefixes: dict[int, set], shift: int, bits: int = 16):
    """Counts, per feature and block, the ``bits`` bits above ``shift`` of the values whose higher
    bits are one of the feature's ``prefixes``, with the least and greatest value behind each
    count.  Values are given as signed integers of the same order.  Spark adds up the counts."""
    def count(batches):
        for x, block in _together(batches):
            found = []
            for b in np.unique(block).tolist():
                columns = np.ascontiguousarray(x[block == b].T) + 0.0  # -0.0 counts as 0.0
                present = (~np.isnan(columns)).sum(axis=1)
                columns.sort(axis=1)  # NaN comes last
                for i, wanted in prefixes.items():
                    plain = columns[i, :present[i]].view(np.int64)
                    ordered = np.where(plain < 0, plain ^ np.int64(2**63 - 1), plain)
                    for prefix in wanted:
                        least = (prefix << shift + bits) - (1 << 63) if shift + bits < 64 else -(1 << 63)
                        greatest = least + (1 << shift + bits) - 1
                        values = ordered[np.searchsorted(ordered, np.int64(least)):np.searchsorted(ordered, np.int64(greatest), "right")]
                        if not len(values):
                            continue
                        bucket = values >> shift & (1 << bits) - 1
                        if shift + bits == 64:
                            bucket ^= 1 << bits - 1  # negative numbers come first
                        first = np.append(0, np.flatnonzero(bucket[1:] != bucket[:-1]) + 1)
                        end = np.append(first[1:], len(values))
                        same = [np.full(len(first), k, np.int64) for k in (i, prefix, b)]
                        found.append(np.array([*same, bucket[first], end - first, values[first], values[end - 1]]))
            if found:
                columns = [c.astype(np.int32) if k in (0, 2, 3) else c for k, c in enumerate(np.hstack(found))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [column.split()[0] for column in COUNTS.split(", ")])
    return count


FEATURES_A_ROW = 16  # how many features' partial statistics travel in one row


def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Count, mean, sum of squared deviations, least and greatest value, each of several
    features, of two sets of rows together (the pairwise update of Chan et al., which stays
    accurate for large means)."""
    (n, mean, m2, lo, hi), (bn, bmean, bm2, blo, bhi) = a.reshape(5, -1), b.reshape(5, -1)
    total, delta = n + bn, bmean - mean
    share = bn / np.maximum(total, 1)
    return np.array([total, mean + delta * share, m2 + bm2 + delta**2 * n * share, np.fmin(lo, blo), np.fmax(hi, bhi)]).ravel()


def summary(df: DataFrame, features, values: Column | None = None, fill: dict | None = None) -> dict[str, dict]:
    """Count, mean, population variance, least and greatest value of each feature, whose nulls
    count as its number in ``fill``, if it has one there.

    One pass: every partition reduces its batches with NumPy, and the partial statistics are
    merged on the executors.
    """
    names = [n for n, _ in features]
    filled = np.array([(fill or {}).get(n) for n in names], "float64")  # NaN: not filled

    def of_batch(x: np.ndarray) -> np.ndarray:
        present = ~np.isnan(x)
        n = present.sum(axis=0)
        mean = np.where(present, x, 0).sum(axis=0) / np.maximum(n, 1)
        m2 = np.where(present, x - mean, 0)**2
        return np.array([n, mean, m2.sum(axis=0), np.where(present, x, np.inf).min(axis=0), np.where(present, x, -np.inf).max(axis=0)]).ravel()

    def partial(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                if fill:
                    x = np.where(batch.column(0).flatten().is_null().to_numpy(zero_copy_only=False).reshape(x.shape), filled, x)
                found = of_batch(x)
                total = found if total is None else _merged(total, found)
        if total is not None:
            total = total.reshape(5, -1)
            yield packed({(at, 0): total[:, at:at + FEATURES_A_ROW].ravel() for at in range(0, len(names), FEATURES_A_ROW)})

    rows = df.select((_array(features) if values is None else values).alias("_x"))
    found = {name: {"n": 0, "mean": None, "var": None, "min": None, "max": None} for name in names}
    for row in added_up(rows.mapInArrow(partial, PACKED), _merged).collect():  # one row per FEATURES_A_ROW features
        for name, (n, mean, m2, lo, hi) in zip(names[row["key"]:], np.reshape(row["values"], (5, -1)).T.tolist()):
            if n and lo == hi:  # constant: free of rounding
                found[name] = {"n": int(n), "mean": lo, "var": 0.0, "min": lo, "max": hi}
            elif n:
                found[name] = {"n": int(n), "mean": mean, "var": m2 / n, "min": lo, "max": hi}
    return found


def moments(df: DataFrame, features, values: Column | None = None, fill: dict | None = None) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each feature, filled as by ``summary``."""
    import math
    return {n: (s["mean"], None if s["var"] is None else math.sqrt(s["var"])) for n, s in summary(df, features, values, fill).items()}


def ranges(df: DataFrame, features, values: Column | None = None, fill: dict | None = None) -> dict[str, tuple[float | None, float | None]]:
    """Least and greatest value of each feature, filled as by ``summary``."""
    return {n: (s["min"], s["max"]) for n, s in summary(df, features, values, fill).items()}


def vocabularies(df: DataFrame, cols) -> dict[str, list]:
    """Distinct values of each categorical column, in binary (UTF-8 byte) order, null first."""
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("category"))
                        for c in cols])
    rows = df.select(F.inline(entries)).distinct().orderBy("column", F.col("category").asc_nulls_first()).collect()
    out = {c: [] for c in cols}
    for r in rows:
        out[r["column"]].append(r["category"])
    return out


def fill_value(c: Column, value) -> Column:
    return c if value is None else F.coalesce(c, F.lit(float(value)))


def scale_value(c: Column, center, spread) -> Column:
    """(x - center) / spread, with spread 0 (or unknown) treated as 1."""
    if center is None:
        return c
    if spread is None or spread == 0:
        return c - F.lit(float(center))
    return (c - F.lit(float(center))) / F.lit(float(spread))


def standard_stats(stats) -> dict:
    return {n: (m, s) for n, (m, s) in stats.items()}


def minmax_stats(stats) -> dict:
    return {n: (lo, None if lo is None or hi is None else hi - lo) for n, (lo, hi) in stats.items()}


def one_hot(cols, vocab: dict, drop_first: bool = False) -> list[tuple[str, Column]]:
    """Indicator features ``column=category``; unseen values give zeros in their block."""
    out = []
    for c in cols:
        cats = vocab[c][1:] if drop_first else vocab[c]
        for cat in cats:
            match = F.col(c).isNull() if cat is None else (F.col(c) == F.lit(cat))
            out.append((f"{c}={cat}", F.when(match, 1.0).otherwise(0.0)))
    return out


def group_medians(df: DataFrame, col: str, by: str) -> DataFrame:
    """Exact per-group medians of ``col`` as a table (by, median)."""
    return exact_medians(df, [(col, F.col(col))], by=[by]).select(by, "median")


def group_median_fill(df: DataFrame, train: DataFrame, col: str, by: str) -> DataFrame:
    """Nulls of ``col`` become the group's training median, else the overall training median."""
    per_group = group_medians(train, col, by)
    overall = medians(train, [(col, F.col(col))])[col]
    joined = df.join(per_group, by, "left")
    filled = F.coalesce(F.col(col).cast("double"), F.col("median"),
                        F.lit(overall).cast("double"))
    return joined.withColumn(col, filled).drop("median")
