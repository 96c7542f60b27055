"""Spelling variants in a corpus: rare words grouped under the common word one letter away.

Near words are found with a bit-sliced position index.  For a block of the vocabulary it holds
one bitset per position and letter: the words with that letter there.  A query word walks
through the index once, and every step updates three bitsets over the whole block: words equal
so far, words with one letter replaced, and words that lack one letter, which are read one
position behind.

Two words with at most one edit agree before and after it.  So the vocabulary is dealt into
groups of words that are equal once one of two parts is left out, and only groups share a
block.  A group that is too large for a block is dealt again by parts half as long, down to
single letters, where no group can have more words than there are letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import kept, small_side

# Runs of A-Z, a-z and U+00C0 to U+00FF in lower-cased UTF-8, where the latter take two bytes.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
LARGEST_GROUP = 4096
COUNTED_AT_ONCE = 200_000


def lower_ascii(text: str) -> bytes:
    """UTF-8 of ``text`` with A-Z, and no other letters, in lower case."""
    return text.encode().lower()


def word_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(word, n) of every run of Latin letters in the whole texts; A-Z count as a-z."""
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([word.decode() for word in counts], pa.string()),
                                           pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(LETTERS.findall(lower_ascii(text.as_py())))
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select(F.col(text_column)).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _groups(words: DataFrame, parts: int, inside: bool) -> DataFrame:
    """``words`` with the groups they fall into when cut into ``parts`` parts.

    A group is (frame, part, rest): words of ``frame`` letters, or one fewer, that are equal
    without that part.  ``inside`` keeps to the halves of the part each row already has.
    """
    cut = lambda part: F.floor(part * F.col("frame") / parts).cast("int")
    if not inside:
        words = words.select("*", F.explode(F.array(F.char_length("word"), F.char_length("word") + 1)).alias("frame"), F.lit(0).alias("part"))
    halves = words.drop("rest", "size").withColumn("part", F.explode(F.array(F.col("part") * 2, F.col("part") * 2 + 1)))
    rest = F.concat_ws("|", F.left("word", cut(F.col("part"))), F.right("word", F.col("frame") - cut(F.col("part") + 1)))
    return halves.withColumn("rest", rest).where(cut(F.col("part")) < cut(F.col("part") + 1))


def _small_groups(words: DataFrame, largest: int) -> DataFrame:
    """All groups in which two near words can meet, each with at most ``largest`` words, or as
    many as there are letters."""
    key, small, parts = ["frame", "part", "rest"], None, 2
    members, longest = _groups(words, parts, False), words.agg(F.max(F.char_length("word"))).first()[0] or 0
    while True:
        members = kept(members, "spelling-groups")
        sizes = kept(members.groupBy(*key).agg(F.count("*").alias("size")).where(F.col("size") > largest), "spelling-sizes")
        hot = None if sizes.isEmpty() or parts > longest else small_side(sizes.drop("size"), 256)
        fine = (members if hot is None else members.join(hot, key, "left_anti")).withColumn("parts", F.lit(parts))
        small = fine if small is None else small.unionByName(fine)
        if hot is None:
            return small
        parts *= 2
        members = _groups(members.join(hot, key, "left_semi"), parts, True)


def _bitsets(column: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each letter of ``column`` the set of rows that have it, 64 rows to a number, and the
    set's place for every letter; letters that don't occur have the last, empty set."""
    letters = np.unique(column)
    place = np.full(256, len(letters))
    place[letters] = np.arange(len(letters))
    rows = np.zeros((len(letters) + 1, width * 64), bool)
    rows[:-1, :len(column)] = column == letters[:, None]
    return np.packbits(rows, axis=1).view(np.uint64), place


def one_edit_apart(words: list[bytes], frame: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) of all pairs in ``words``, distinct texts of ``frame`` or ``frame`` - 1
    one-byte letters, where a has ``frame`` letters and b comes from a by replacing or leaving
    out one.  Pairs of equal length appear both ways."""
    n, width = len(words), -(-len(words) // 64)
    codes = np.frombuffer(b"".join(word.ljust(frame, b"\0") for word in words), np.uint8).reshape(n, frame)
    whole = np.array([len(word) == frame for word in words])
    queries = np.flatnonzero(whole)
    asked = codes[queries]
    equal = np.full((len(queries), width), ~np.uint64(0))
    replaced, lacking, before = np.zeros_like(equal), np.zeros_like(equal), None
    for at in range(frame):
        sets, place = _bitsets(codes[:, at], width)
        here = sets[place[asked[:, at]]]
        lacking = equal if before is None else (lacking & before[0][before[1][asked[:, at]]]) | equal
        replaced = (replaced & here) | (equal & ~here)
        equal = equal & here
        before = sets, place
    of_length = np.zeros((2, width * 64), bool)
    of_length[0, :n], of_length[1, :n] = whole, ~whole
    longer, shorter = np.packbits(of_length, axis=1).view(np.uint64)
    found = ((replaced & longer) | (lacking & shorter)).view(np.uint8)
    row, byte = np.nonzero(found)
    hit, bit = np.nonzero(np.unpackbits(found[row, byte][:, None], axis=1))
    return queries[row[hit]], byte[hit] * 8 + bit


def near_words(words: DataFrame, largest: int = LARGEST_GROUP) -> DataFrame:
    """(word, n, near, near_n) for all pairs of ``words`` (word, n) that differ by exactly one
    inserted, deleted or replaced letter, both ways."""
    def look(table: pa.Table) -> pa.RecordBatch:
        texts = table["word"].to_pylist()
        distinct = {text: at for at, text in enumerate(texts)}
        rows = np.fromiter(distinct.values(), np.int64)
        a, b = one_edit_apart([text.encode("latin-1") for text in distinct], table["frame"][0].as_py())
        table = table.select(["word", "n"]).combine_chunks()
        a, b = table.take(pa.array(rows[a])), table.take(pa.array(rows[b]))
        return pa.table([*a.columns, *b.columns], ["word", "n", "near", "near_n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Looks through whole groups of one frame together, up to about ``largest`` words."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            if rest.num_rows > 4 * largest:
                cuts = _cuts(rest, largest)
                for start, end in zip(cuts[:-2], cuts[1:-1]):
                    yield from look(rest.slice(start, end - start)).to_batches()
                rest = rest.slice(cuts[-2])
        if rest is not None and rest.num_rows:
            cuts = _cuts(rest, largest)
            for start, end in zip(cuts, cuts[1:]):
                yield from look(rest.slice(start, end - start)).to_batches()

    groups = _small_groups(words, largest).withColumn("group", F.xxhash64("frame", "part", "parts", "rest"))
    groups = groups.select("frame", "group", "word", "n").repartition("frame", "group").sortWithinPartitions("frame", "group")
    pairs = groups.mapInArrow(search, "word string, n long, near string, near_n long")
    pairs = pairs.select(F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("pair"))
    return pairs.select("pair.*").distinct()


def _cuts(table: pa.Table, largest: int) -> list[int]:
    """Row numbers that cut a sorted table between groups, into parts of one frame with about
    ``largest`` rows at most unless a single group has more."""
    frame, group = table["frame"].to_numpy(), table["group"].to_numpy()
    starts = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (frame[1:] != frame[:-1])])
    ends = np.r_[starts[1:], len(group)]
    cuts = [0]
    for start, end in zip(starts.tolist(), ends.tolist()):
        if start > cuts[-1] and (end - cuts[-1] > largest // 4 or frame[start] != frame[cuts[-1]]):
            cuts.append(start)
    return [*cuts, len(group)]


def _roots(links: DataFrame) -> DataFrame:
    """(word, root): where each word of ``links`` (word, form) ends up by following forms.

    Every pass doubles the steps taken.  Counts grow along a chain, so it has no cycles."""
    links = kept(links.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = kept(links.join(further, "root", "left"), "spelling-roots")
        links = found.select("word", F.coalesce("further", "root").alias("root"))
        if found.where("further is not null").isEmpty():
            return links


def spelling_variants(docs: DataFrame, text_column: str = "text", least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """One row per word of the corpus with ``least_letters`` letters and ``least_count``
    occurrences or more: word, form, root, n, n_near, form_n.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF over whole texts; only A-Z are
    lower-cased.  ``n_near`` counts the words one inserted, deleted or replaced letter away.
    The commonest of them (ties: first in code-point order) is the word's ``form``, with
    ``form_n`` occurrences, if it is at least ``times`` as frequent.  ``root`` follows the
    forms to the last one.  Null and empty texts have no words; repeated rows count each time;
    a table without texts gives no rows; other columns are ignored.
    """
    words = word_counts(docs, text_column).where((F.col("n") >= least_count) & (F.char_length("word") >= least_letters))
    words = kept(words, "spelling-words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near", "near_n", "n")).alias("best"))
    close = F.col("best.near_n") >= times * F.col("best.n")
    near = kept(near.select("word", "n_near", F.when(close, F.col("best.near")).alias("form"), F.when(close, F.col("best.near_n")).alias("form_n")), "spelling-near")
    found = near.join(_roots(near.where("form is not null")), "word", "left")
    return words.join(found, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
