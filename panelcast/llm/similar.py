"""Groups of similar texts: bucketed MinHash sketches, compared in small buckets, confirmed
on the full sets of word runs, joined into connected components.

Callers decide which buckets a sketch falls into; everything after that is shared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import components
from panelcast.llm.shingles import MINHASHES, minhashes, shingle_set
from panelcast.llm.tables import kept, small_side

# Buckets up to this size are compared exhaustively; larger ones are split further.
LARGEST_BUCKET = 2048
DEEPEST_SPLIT = 12
# Pairs whose sketches agree less than this are not looked at: four standard errors of a
# 128-hash estimate below the threshold.
MARGIN = 0.15


def sketches(texts: DataFrame, buckets: Callable[[np.ndarray], np.ndarray], words: int = 5) -> DataFrame:
    """One row per distinct ``item`` of ``texts`` (item, text): the size of its set of word
    runs, one byte of each MinHash, and its buckets."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, least, found = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), words)
                hashes = minhashes(shingles) if len(shingles) else np.empty(0, np.uint32)
                sizes.append(len(shingles))
                least.append(hashes.astype(np.uint8).tobytes())
                found.append(buckets(hashes).astype(np.int64) if len(shingles) else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column("item"), pa.array(sizes, pa.int64()), pa.array(least, pa.binary()),
                pa.array(found, pa.list_(pa.int64()))], ["item", "n_shingles", "sketch", "buckets"])

    schema = "item string, n_shingles long, sketch binary, buckets array<long>"
    return kept(texts.select("item", "text").mapInArrow(sketch, schema).dropDuplicates(["item"]), "sketches")


def _with_sizes(members: DataFrame) -> DataFrame:
    """Members (bucket, item) of buckets with two or more items, with the bucket's size."""
    sizes = kept(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "sizes")
    return kept(members.join(small_side(sizes, 24), "bucket"), "members")


def _split(large: DataFrame, sketched: DataFrame, level: int) -> DataFrame:
    """Members of large buckets, dealt into sub-buckets by one or two more of their hashes.

    A bucket picks its own hashes: one always and a second in a third of the buckets, 4/3 in
    the mean, so that a pair of similarity 3/4 is expected to stay together once per level.
    """
    def child(n: int):
        at = F.pmod(F.xxhash64("bucket", F.lit(level), F.lit(n)), F.lit(MINHASHES)).cast("int")
        return F.xxhash64("bucket", F.lit(n), at, F.substring("sketch", at + 1, F.lit(1)))

    second = F.pmod(F.xxhash64("bucket", F.lit(level)), F.lit(3)) == 0
    children = F.when(second, F.array(child(0), child(1))).otherwise(F.array(child(0)))
    return (large.join(sketched.select("item", "sketch"), "item")
            .select(F.explode(children).alias("bucket"), "item").distinct())


def _dealt(large: DataFrame) -> DataFrame:
    """Buckets that no further hash could split, in blocks that all hold the bucket's least
    item: their texts are nearly equal, and stay connected through it."""
    blocks = F.ceil(F.col("size") * 2 / LARGEST_BUCKET)
    rows = large.select(F.xxhash64("bucket", F.pmod(F.xxhash64("item"), blocks)).alias("bucket"), "item")
    least = large.groupBy("bucket").agg(F.min("item").alias("item"), F.first("size").alias("size"))
    least = least.select("item", "bucket", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    return rows.union(least.select(F.xxhash64("bucket", "block"), "item")).distinct()


def small_buckets(sketched: DataFrame) -> DataFrame:
    """(bucket, size, item) with at most LARGEST_BUCKET items in nearly every bucket."""
    members = _with_sizes(sketched.select(F.explode("buckets").alias("bucket"), "item").distinct())
    small = members.where(F.col("size") <= LARGEST_BUCKET)
    for level in range(DEEPEST_SPLIT):
        large = members.where(F.col("size") > LARGEST_BUCKET)
        if large.isEmpty():
            return small
        members = _with_sizes(_split(large, sketched, level))
        small = small.union(members.where(F.col("size") <= LARGEST_BUCKET))
    return small.union(_with_sizes(_dealt(members.where(F.col("size") > LARGEST_BUCKET))))


def _alike(table: pa.Table, alike: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers (a, b) of members of one bucket, a before b, whose roots differ and whose
    sketches agree in a share of at least ``alike``, with that share.  ``table`` holds whole
    buckets, sorted; each part of the result has a ``b`` once at most."""
    bucket = table["bucket"].to_numpy()
    codes = table["root"].combine_chunks().dictionary_encode().indices.to_numpy()
    sizes = table["n_shingles"].to_numpy()
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(bucket), MINHASHES)
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    lengths = np.diff(np.append(starts, len(bucket)))
    left = np.repeat(starts + lengths, lengths) - np.arange(len(bucket))  # rows to the bucket's end
    for step in range(1, int(lengths.max(initial=0))):
        a = np.flatnonzero(left > step)
        b = a + step
        fit = (codes[a] != codes[b]) & (np.minimum(sizes[a], sizes[b]) >= (alike + MARGIN) * np.maximum(sizes[a], sizes[b]) - 1e-9)
        a, b = a[fit], b[fit]
        for at in range(0, len(a), 65_536):
            x, y = a[at:at + 65_536], b[at:at + 65_536]
            same = (sketch[x] == sketch[y]).mean(axis=1)
            yield x[same >= alike], y[same >= alike], same[same >= alike]


def _nearest(table: pa.Table, alike: float) -> pa.RecordBatch:
    """Each item with the most similar one before it in its bucket."""
    best, partner = np.zeros(table.num_rows), np.full(table.num_rows, -1)
    for a, b, same in _alike(table, alike):
        better = same > best[b]
        best[b[better]], partner[b[better]] = same[better], a[better]
    found, item = np.flatnonzero(partner >= 0), table["item"].combine_chunks()
    return pa.RecordBatch.from_arrays([item.take(pa.array(partner[found])), item.take(pa.array(found))], ["a", "b"])


def _unsettled(table: pa.Table, alike: float) -> list[pa.RecordBatch]:
    """The members of each bucket that resemble one of another root."""
    found = np.zeros(table.num_rows, bool)
    for a, b, _ in _alike(table, alike):
        found[a] = found[b] = True
    return table.select(["bucket", "item", "root"]).filter(pa.array(found)).to_batches()


def _over_buckets(members: DataFrame, sketched: DataFrame, roots: DataFrame | None, look: Callable[[pa.Table], list[pa.RecordBatch]],
                  schema: str) -> DataFrame:
    """``look`` applied to whole buckets, whose rows have bucket, item, root, n_shingles and
    sketch.  Items missing in ``roots`` (node, root) are their own root."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            rest.append(batch)
            table = pa.Table.from_batches(rest)
            bucket = table["bucket"].to_numpy()
            whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if whole > 2 * LARGEST_BUCKET:
                yield from look(table.slice(0, whole))
                rest = table.slice(whole).to_batches()
        if rest and (table := pa.Table.from_batches(rest)).num_rows:
            yield from look(table)

    rows = members.join(sketched.select("item", "n_shingles", "sketch"), "item")
    if roots is None:
        rows = rows.withColumn("root", F.col("item"))
    else:
        rows = rows.join(roots.select(F.col("node").alias("item"), "root"), "item", "left").withColumn("root", F.coalesce("root", "item"))
    rows = rows.select("bucket", "item", "root", "n_shingles", "sketch").repartition("bucket").sortWithinPartitions("bucket", "item")
    return rows.mapInArrow(run, schema)


def sets_of(items: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """(item, shingles): the full sets of word runs of ``items`` (item), read from ``texts``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), words).astype(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(found, pa.list_(pa.int64()))], ["item", "shingles"])

    items = kept(items.distinct(), "candidates")
    found = texts.join(small_side(items, 64), "item", "left_semi").groupBy("item").agg(F.first("text").alias("text"))
    return kept(found.mapInArrow(sets, "item string, shingles array<long>"), "sets")


def confirmed(pairs: DataFrame, texts: DataFrame, threshold: float, words: int = 5) -> DataFrame:
    """The ``pairs`` whose full sets of word runs reach the similarity ``threshold``."""
    wanted = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("item")), texts, words)
    both = (pairs.join(wanted.select(F.col("item").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(wanted.select(F.col("item").alias("b"), F.col("shingles").alias("of_b")), "b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    both = both.select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("total"))
    # similarity >= threshold in whole hundredths, without rounding
    return both.where(100 * F.col("shared") >= round(100 * threshold) * (F.col("total") - F.col("shared"))).select("a", "b")


def joined_roots(table: pa.Table, threshold: float) -> pa.Table:
    """Links (a, b) that join the roots of one bucket's items (item, root, shingles) wherever
    two sets reach ``threshold``: at most one link fewer than there are roots.

    Of two items with different roots, one is outside the commonest root, so only those are
    compared with the others.
    """
    table = table.take(pa.array(np.argsort(pc.list_value_length(table["shingles"]).to_numpy(), kind="stable")))
    sets = table["shingles"].combine_chunks()
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    numbers = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    present = np.zeros(len(numbers), np.int64)
    roots = table["root"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    percent, links = round(100 * threshold), []
    for x in np.flatnonzero(roots != np.bincount(roots).argmax()):
        # sorted by size, the sets large and small enough to reach the threshold are neighbours
        low, high = np.searchsorted(100 * sizes, percent * sizes[x]), np.searchsorted(percent * sizes, 100 * sizes[x], "right")
        if (roots[low:high] == roots[x]).all():
            continue
        own = numbers[starts[x]:ends[x]]
        present[own] = 1
        shared = np.add.reduceat(present[numbers[starts[low]:ends[high - 1]]], starts[low:high] - starts[low])
        present[own] = 0
        for y in low + np.flatnonzero(100 * shared >= percent * (sizes[x] + sizes[low:high] - shared)):
            if roots[y] != roots[x]:
                links.append((x, y))
                roots[roots == roots[y]] = roots[x]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    item = table["item"].combine_chunks()
    return pa.table({"a": item.take(pa.array(a)), "b": item.take(pa.array(b))})


def groups(texts: DataFrame, sketched: DataFrame, threshold: float = 0.75, words: int = 5) -> DataFrame:
    """(node, root) of every item linked to another; root is the least item of its group.

    Each item's likeliest partner in each bucket is confirmed first, which connects most
    groups.  Then the members of a bucket that resemble one of another group are compared
    there on their full sets.  So a group never needs all its pairs as rows.
    """
    members, alike = small_buckets(sketched), threshold - MARGIN
    pairs = _over_buckets(members, sketched, None, lambda table: [_nearest(table, alike)], "a string, b string")
    links = kept(confirmed(kept(pairs.distinct(), "pairs"), texts, threshold, words), "links")
    stars = components(links)
    rest = _over_buckets(members, sketched, stars, lambda table: _unsettled(table, alike), "bucket long, item string, root string")
    rest = kept(rest, "unsettled")
    rest = rest.join(sets_of(rest.select("item"), texts, words), "item").select("bucket", "item", "root", "shingles")
    more = kept(rest.groupBy("bucket").applyInArrow(lambda table: joined_roots(table, threshold), "a string, b string"), "links")
    if more.isEmpty():
        return stars
    return components(stars.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
