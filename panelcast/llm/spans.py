"""Regular-expression matches with their code-point positions, in Spark SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 64
NO_SPANS = "cast(array() as array<struct<start: bigint, end: bigint, value: string, before: string>>)"


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_total(values: Column) -> Column:
    """Sums of a long array up to and including each element.

    Sums run inside blocks of 64 elements and over the blocks' totals, so a text with very
    many matches doesn't cost the square of their number.
    """
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda a, x: a + x)

    def inside(part: Column, before: Column) -> Column:
        return F.transform(part, lambda x, j: before + total(F.slice(part, 1, j + 1)))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
                         lambda b: F.slice(values, b * BLOCK + 1, BLOCK))
    return let(blocks, lambda parts: let(F.transform(parts, total), lambda totals: F.flatten(
        F.transform(parts, lambda part, i: let(total(F.slice(totals, 1, i)), lambda before: inside(part, before))))))


def with_matches(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Adds, for each named pattern, its leftmost non-overlapping matches in ``text``.

    Each is an array<struct<start,end,value,before>> in code points, ``end`` exclusive;
    ``before`` has up to 24 characters that precede the match.  The text between matches comes from splitting at the same pattern, which gives the positions;
    that runs only on texts that match.  ``text`` must not be null.
    """
    names = list(patterns)
    df = df.withColumns({n: F.regexp_extract_all(text, F.lit(p), F.lit(0)) for n, p in patterns.items()})
    df = df.withColumns({f"{n}_gaps": F.when(F.size(n) > 0, F.split(text, p, -1)) for n, p in patterns.items()})
    df = df.withColumns({f"{n}_ends": F.when(F.size(n) > 0, _ends(F.col(n), F.col(f"{n}_gaps"))) for n in names})
    df = df.withColumns({n: F.when(F.size(n) > 0, _spans(F.col(n), F.col(f"{n}_gaps"), F.col(f"{n}_ends")))
                         .otherwise(F.expr(NO_SPANS)) for n in names})
    return df.drop(*[f"{n}_{part}" for n in names for part in ("gaps", "ends")])


def _ends(values: Column, gaps: Column) -> Column:
    return running_total(F.transform(values, lambda v, i: (F.char_length(F.get(gaps, i)) + F.char_length(v)).cast("long")))


def _spans(values: Column, gaps: Column, ends: Column) -> Column:
    return F.transform(values, lambda v, i: F.struct(
        (F.get(ends, i) - F.char_length(v)).alias("start"), F.get(ends, i).alias("end"), v.alias("value"),
        F.right(F.get(gaps, i), F.lit(24)).alias("before")))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def labelled(spans: Column, kind: str) -> Column:
    """The spans with their ``kind`` as first field."""
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                 s["value"].alias("value"), s["before"].alias("before")))


def apart(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span in the array's order, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The Luhn check of a digit string: every second digit from the right counts double."""
    each = F.filter(F.split(F.reverse(number), ""), lambda d: d != "")
    doubled = F.transform(each, lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                          .otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0
