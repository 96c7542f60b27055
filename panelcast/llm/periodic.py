"""Stretches of a text that repeat themselves: the same words again and again at a fixed period.

If words repeat with period q often enough, the k words at the stretch's start occur again q
words later.  For periods up to 16 words k is 16; for each doubling of the period k doubles
too, which a stretch of three periods still holds.  So k is never below q, and the next
occurrence of the k words inside the stretch is exactly one period away.

Each such pair of places in one document is a seed on a diagonal (all pairs of words that are
``lag`` apart).  A seed is extended both ways as far as the words agree, and a table with the
furthest place covered per lag skips the seeds that lie in a stretch already found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.shingles import mixed

SEED_WORDS = 16
LETTERS_AT_ONCE = 4_000_000


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading places of two equally long arrays agree."""
    start, size = 0, 64
    while start < len(left):
        differing = left[start:start + size] != right[start:start + size]
        if differing.any():
            return start + int(differing.argmax())
        start, size = start + size, size * 2
    return len(left)


def _seeds(words: np.ndarray, document: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, lags), in order of place, of word sequences that occur again ``lag`` words later in the
    same document; one pair of arrays for each range of lags."""
    hashes, k = mixed(words.astype(np.uint64) + (document.astype(np.uint64) << np.uint64(32))), 1
    places = np.arange(len(words))
    while len(places):
        if k >= SEED_WORDS:
            order = np.argsort(hashes[places], kind="stable")
            sorted_places, sorted_hashes = places[order], hashes[places][order]
            again = sorted_hashes[1:] == sorted_hashes[:-1]
            at, lag = sorted_places[:-1][again], np.diff(sorted_places)[again]
            near = (lag <= k) & ((lag > k // 2) | (k == SEED_WORDS))
            by_place = np.argsort(at[near])
            yield at[near][by_place], lag[near][by_place]
            # only what occurs twice can be the start of a longer sequence that does
            places = np.sort(sorted_places[np.r_[again, False] | np.r_[False, again]])
        places = places[places + 2 * k <= len(words)]
        places = places[document[places] == document[places + 2 * k - 1]]
        doubled = np.zeros_like(hashes)
        # the second half may start at a place that was sorted out, so all hashes are doubled
        doubled[:len(hashes) - k] = mixed(hashes[:len(hashes) - k] * np.uint64(3) + hashes[k:])
        hashes, k = doubled, 2 * k


def periodic_runs(words: np.ndarray, document: np.ndarray, least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every periodic stretch, by start and period, over the words
    (numbers) of several documents in a row; ``document`` numbers each word's document."""
    found = []
    starts = np.searchsorted(document, np.arange(document[-1] + 2)) if len(document) else None
    for places, lags in _seeds(words, document):
        covered: dict[int, int] = {}
        for place, lag in zip(places.tolist(), lags.tolist()):
            if place < covered.get(lag, 0):
                continue
            first, end = starts[document[place]], starts[document[place] + 1]
            ahead = _agreeing(words[place:end - lag], words[place + lag:end])
            back = _agreeing(words[first:place][::-1], words[first + lag:place + lag][::-1])
            covered[lag] = place + max(ahead, 1)
            length = back + ahead + lag
            if length >= max(least_words, least_periods * lag):
                found.append((place - back, length, lag))
    return sorted(found, key=lambda run: (run[0], run[2]))


def with_periodic_runs(docs: DataFrame, text_column: str = "text", least_words: int = 24, least_periods: int = 3) -> DataFrame:
    """``docs`` with two more columns: ``runs``, an array of (start, length, period), and
    ``collapsed``, the text without the repetitions.

    Words are separated by ASCII white space and numbered from 0.  A run is a stretch of at
    least ``least_words`` words (24 or more) and ``least_periods`` periods (3 or more) in which
    words one period apart are equal; ``period`` is its smallest, and no neighbouring word
    continues it.  Runs are ordered by start, then period.  ``collapsed`` has the words that no
    run repeats, joined by single spaces: each run keeps its first period, unless another run
    repeats that.  Null and blank texts have no runs and an empty ``collapsed``; repeated rows
    are treated alike; columns named ``runs`` or ``collapsed`` are replaced.
    """
    if least_words < 24 or least_periods < 3:
        raise ValueError("runs need at least 24 words and 3 periods")

    def look(texts: list[str | None]) -> tuple[list, list]:
        split = [text.encode().split() if text else [] for text in texts]
        sizes = np.array([len(words) for words in split], np.int64)
        ends = np.cumsum(sizes)
        numbers = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False)
        repeated, runs = {}, [[] for _ in texts]
        document = np.repeat(np.arange(len(texts)), sizes)
        for start, length, period in periodic_runs(numbers, document, least_words, least_periods):
            at = int(document[start])
            start -= int(ends[at] - sizes[at])
            runs[at].append({"start": start, "length": length, "period": period})
            repeated.setdefault(at, np.zeros(sizes[at], bool))[start + period:start + length] = True
        for at, drop in repeated.items():
            split[at] = [split[at][i] for i in np.flatnonzero(~drop)]
        return runs, [b" ".join(words).decode() for words in split]

    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = np.cumsum(pc.binary_length(batch.column(batch.num_columns - 1)).fill_null(0).to_numpy())
            cuts = np.flatnonzero(np.diff(letters // LETTERS_AT_ONCE)) + 1
            for start, end in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
                part = batch.slice(start, end - start)
                runs, collapsed = look(part.column(part.num_columns - 1).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(runs, kind), pa.array(collapsed, pa.string())],
                                                 names=[*names, "runs", "collapsed"])

    text = F.col(text_column)
    rest = docs.drop("runs", "collapsed")
    names = [f"c{i}" for i in range(len(rest.columns))]
    schema = T.StructType([T.StructField(name, field.dataType) for name, field in zip(names, rest.schema)])
    run = T.StructType([T.StructField(part, T.LongType()) for part in ("start", "length", "period")])
    schema = schema.add("runs", T.ArrayType(run)).add("collapsed", T.StringType())
    found = docs.select(*[F.col(c) for c in rest.columns], text.alias("_text")).toDF(*names, "_text").mapInArrow(search, schema)
    return found.toDF(*rest.columns, "runs", "collapsed")


def run_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document the number of periodic runs, the one with most repetitions (ties: the
    first, then the shorter period) and digests of all runs and of the collapsed text."""
    found = with_periodic_runs(docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")))
    strongest = F.array_max(F.transform("runs", lambda run: F.struct(
        (run["length"] / run["period"]).alias("ratio"), (-run["start"]).alias("start"), (-run["period"]).alias("period"), run["length"].alias("length"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"].cast("string"), run["length"].cast("string"), run["period"].cast("string")), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), strongest.alias("top"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"), (-F.col("top.period")).alias("period"),
                        F.expr("(1000 * top.length) div -top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
