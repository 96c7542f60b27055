"""Text fingerprints that show how two versions differ: invertible Bloom lookup sketches.

A sketch holds, for each cell, the number and the XOR of the paragraph digests that fall into
it; empty cells are left out.  Subtracting two sketches leaves only the paragraphs that
differ; a cell left with one of them reveals it, which frees others, until none is left.  If
that fails, it is tried again with sketches of 16 times as many cells.  As empty cells take no
room, comparisons start at a size that settles most pairs at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.spans import let

TABLES, PLACES = 3, 8  # a digest falls into one cell of each table
GROWTH = 16
LEVELS = range(2, 5)  # sketches to compare by; the last has room for over a million differences
ROUNDS = 20
PARAGRAPH = r"\n+|(?<=[.!?])\x20"


def digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs; those of several sentences are cut up."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH), lambda p: p != "")
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _entries(keys: Column, n: int, level: int) -> Column:
    """Each digest in its cell of every table, counted ``n`` times."""
    places = PLACES * GROWTH**level

    def in_tables(key: Column) -> Column:
        return let(F.xxhash64(key, F.lit(level)), lambda check: F.array(*[F.struct(
            (F.shiftrightunsigned(check, 21 * table).bitwiseAND(F.lit(places - 1)) + places * table).alias("at"),
            F.lit(n).alias("n"), key.alias("key"), check.alias("check")) for table in range(TABLES)]))
    return F.flatten(F.transform(keys, in_tables))


def _cells(entries: Column) -> Column:
    """The entries added up by cell, without cells that come to nothing."""
    def added(own: Column) -> Column:
        rest = F.slice(own, 2, F.size(own))
        return F.when(F.size(own) == 1, own[0]).otherwise(F.aggregate(rest, own[0], lambda a, x: F.struct(
            a["at"].alias("at"), (a["n"] + x["n"]).alias("n"), a["key"].bitwiseXOR(x["key"]).alias("key"), a["check"].bitwiseXOR(x["check"]).alias("check"))))

    def by_cell(ordered: Column) -> Column:
        numbers = F.transform(ordered, lambda x, i: F.when((i == 0) | (F.get(ordered, i - 1)["at"] != x["at"]), i))
        return let(F.array_compact(numbers), lambda starts: F.transform(starts, lambda start, j: added(
            F.slice(ordered, start + 1, F.coalesce(F.get(starts, j + 1), F.size(ordered)) - start))))
    return F.filter(let(F.sort_array(entries), by_cell), lambda c: (c["n"] != 0) | (c["key"] != 0) | (c["check"] != 0))


def fingerprint(keys: Column) -> Column:
    """The smallest sketch of a set of digests as text: their number, then each cell."""
    return F.concat_ws(",", F.size(keys).cast("string"), F.transform(_cells(_entries(keys, 1, 0)), lambda c: F.concat_ws(
        ":", c["at"].cast("string"), c["n"].cast("string"), F.hex(c["key"]), F.hex(c["check"]))))


def _peeled(cells: Column, level: int) -> Column:
    """(cells, first, second): what is left after peeling, and how many digests were only in
    the first and only in the second set."""
    def alone(left: Column, n: int) -> Column:
        found = F.filter(left, lambda c: (c["n"] == n) & (F.xxhash64(c["key"], F.lit(level)) == c["check"]))
        return F.array_distinct(F.transform(found, lambda c: c["key"]))

    def unknown(left: Column, f: Column) -> Column:
        """The XOR of the first table's check hashes without those found: 0 if none is left."""
        own = F.aggregate(left, F.lit(0).cast("long"), lambda a, c: F.when(c["at"] < PLACES * GROWTH**level, a.bitwiseXOR(c["check"])).otherwise(a))
        return F.aggregate(F.concat(f["first"], f["second"]), own, lambda a, key: a.bitwiseXOR(F.xxhash64(key, F.lit(level))))

    def step(state: Column, _: Column) -> Column:
        found = F.struct(alone(state["cells"], 1).alias("first"), alone(state["cells"], -1).alias("second"))
        return let(found, lambda f: F.when(F.size(f["first"]) + F.size(f["second"]) == 0, state).otherwise(F.struct(
            F.when(unknown(state["cells"], f) == 0, F.slice(state["cells"], 1, 0)).otherwise(
                _cells(F.concat(state["cells"], _entries(f["first"], -1, level), _entries(f["second"], 1, level)))).alias("cells"),
            (state["first"] + F.size(f["first"])).alias("first"), (state["second"] + F.size(f["second"])).alias("second"))))

    start = F.struct(cells.alias("cells"), F.lit(0).alias("first"), F.lit(0).alias("second"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def with_likeness(df: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Adds the share of the digests of either column that are in both, 1 if both are empty.

    It follows from the difference of their sketches, which grow until it can be peeled.
    """
    found = f"{name} found"
    for level in LEVELS:
        difference = _cells(F.concat(_entries(F.col(a), 1, level), _entries(F.col(b), -1, level)))
        tried = let(_peeled(difference, level), lambda left: F.struct(
            left["first"].alias("first"), left["second"].alias("second"), (F.size(left["cells"]) == 0).alias("done")))
        df = df.withColumn(found, tried if level == LEVELS[0] else F.when(F.col(found)["done"], F.col(found)).otherwise(tried))
    share = (F.size(a) - F.col(found)["first"]) / (F.size(a) + F.col(found)["second"])
    return df.withColumn(name, F.when(F.size(a) + F.size(b) == 0, F.lit(1.0)).otherwise(share)).drop(found)
