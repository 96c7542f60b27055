"""Token files: texts as token ids, compressed by a grammar of repeated pairs per shard.

A shard is one row of a Parquet folder.  Re-Pair replaces frequent pairs of symbols by new
ones, again and again; the rules, the length each new symbol expands to, and where each
document's symbols end allow any document to be decoded by itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import read_corpus
from panelcast.session import job_folder

SHARD_TOKENS = 1_000_000
ROUNDS, RULES_PER_ROUND, LEAST_COUNT = 6, 2_000, 8
SHARDS = ("part int, shard int, doc_ids array<string>, doc_ends array<long>, symbol_ends array<long>,"
          " first_rule int, rules binary, rule_lengths binary, symbols binary")
CACHED_PIECES = 400_000


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable bytes stand for
    themselves, the others follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class PieceEncoder(dict):
    """Token ids of texts, as bytes of 32-bit integers, with those of frequent words kept.

    Byte-level BPE never joins a blank to what precedes it, so a text with single blanks
    only can be encoded from blank to blank.  Others are encoded whole, as are those that
    spell a special token of the vocabulary.
    """

    word = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([.,;:!?]?)")

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.unsafe = re.compile("|".join([r" [\s\x85\xa0]", *special]))
        self.model = self.tokenizer.model
        self.letters = byte_letters()

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if match := self.word.fullmatch(piece):
            parts = [p.encode().decode("latin-1").translate(self.letters) for p in match.groups() if p]
            ids = np.array([token.id for p in parts for token in self.model.tokenize(p)], np.uint32).tobytes()
        else:
            ids = self.whole(piece)
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if self.unsafe.search(text):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0"))) if "\0" not in text else self.whole(text)


def repair(symbols: np.ndarray, first_rule: int, barrier: int) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair in rounds: (the shorter sequence, rules as pairs of symbols).

    Rule i writes symbol ``first_rule`` + i.  Each round counts all pairs and replaces the
    most frequent ones from left to right.  No rule spans a ``barrier``.
    """
    rules: list[np.ndarray] = []
    made = 0
    for _ in range(ROUNDS):
        keys = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        joined = (symbols[:-1] != barrier) & (symbols[1:] != barrier)
        ordered = np.sort(keys[joined])
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.empty(0, np.int64)
        counts = np.diff(np.append(starts, len(ordered)))
        often = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(often):
            break
        often = often[np.argsort(-counts[often], kind="stable")[:RULES_PER_ROUND]]
        pairs = ordered[starts[often]]
        # a hash table of 2**20 places; of two pairs at one place, the more frequent is kept
        place = lambda k: ((k * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
        pairs = pairs[np.sort(np.unique(place(pairs), return_index=True)[1])]
        table = np.full(2**20, -1, np.int32)
        table[place(pairs)] = np.arange(len(pairs))
        rule = table[place(keys)]
        at = np.flatnonzero((rule >= 0) & (pairs[rule] == keys))
        # in a run of overlapping pairs, every second one is replaced
        run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, at, 0)) if len(at) else at
        at = at[(at - run_start) % 2 == 0]
        symbols = symbols.copy()
        symbols[at] = first_rule + made + rule[at]
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols = symbols[stay]
        rules.append(np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        made += len(pairs)
    return symbols, np.concatenate(rules) if rules else np.empty((0, 2), np.uint32)


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while len(compound := np.flatnonzero(symbols >= first_rule)):
        pairs = rules[symbols[compound] - first_rule]
        symbols = np.insert(symbols, compound + 1, pairs[:, 1])
        symbols[compound + np.arange(len(compound))] = pairs[:, 0]
    return symbols


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule's symbol expands to."""
    lengths = np.ones(first_rule + len(rules), np.int64)
    done = 0
    while done < len(rules):  # rules of one round use earlier symbols only
        later = np.flatnonzero(rules[done:].max(axis=1) >= first_rule + done)
        upto = done + (int(later[0]) if len(later) else len(rules) - done)
        lengths[first_rule + done:first_rule + upto] = lengths[rules[done:upto]].sum(axis=1)
        done = upto
    return lengths[first_rule:]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                      end_id: int = 0) -> None:
    """Writes every text's token ids and ``end_id`` to ``folder``, in ascending order of ids.

    Rows without an id come first; rows that repeat an id are separate documents in a fixed
    order.  Null and empty texts have the end id only.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = PieceEncoder(tokenizer_json), TaskContext.get().partitionId()
        barrier = encoder.tokenizer.get_vocab_size()  # stands for the end id, which texts may hold too
        end = np.array([barrier], np.uint32).tobytes()
        ids, found, size, shard = [], [], 0, 0

        def packed() -> pa.RecordBatch:
            symbols = np.frombuffer(b"".join(found), np.uint32)
            doc_ends = np.flatnonzero(symbols == barrier) + 1
            short, rules = repair(symbols, barrier + 1, barrier)
            width = np.uint16 if barrier + 1 + len(rules) <= 2**16 else np.uint32
            row = [[part], [shard], [ids], [doc_ends], [np.flatnonzero(short == barrier) + 1], [barrier + 1], [rules.tobytes()],
                   [rule_lengths(rules, barrier + 1).astype(np.uint32).tobytes()], [short.astype(width).tobytes()]]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), *[pa.binary()] * 3]
            names = [c.split()[0] for c in SHARDS.split(",")]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds)], names)

        for batch in batches:
            for name, text in zip(batch.column("id"), batch.column("text")):
                found += [encoder.encode(text.as_py()), end]
                ids.append(name.as_py())
                size += len(found[-2]) // 4 + 1
                if size >= SHARD_TOKENS:
                    yield packed()
                    ids, found, size, shard = [], [], 0, shard + 1
        if ids:
            yield packed()

    rows = docs.select(F.col(id_column).alias("order"), F.xxhash64(text_column).alias("tie"), F.col(text_column).alias("text"))
    rows = rows.repartitionByRange("order", "tie").sortWithinPartitions("order", "tie")
    rows.select(F.col("order").cast("string").alias("id"), "text").mapInArrow(shards, SHARDS).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str, end_id: int = 0) -> DataFrame:
    """(doc_id string, start, ids binary) of each document in ``folder``; ``ids`` are 32-bit
    little-endian integers, and ``start`` counts the ids of all documents before it."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2)
                width = np.uint16 if row["first_rule"] + len(rules) <= 2**16 else np.uint32
                ids = expand(np.frombuffer(row["symbols"], width).astype(np.uint32), rules, row["first_rule"])
                ids[np.array(row["doc_ends"]) - 1] = end_id
                starts = [0, *row["doc_ends"][:-1]]
                texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, row["doc_ends"])]
                yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * len(texts), pa.int32()), pa.array([row["shard"]] * len(texts), pa.int32()),
                                                  pa.array(row["doc_ids"], pa.string()), pa.array(starts, pa.int64()), pa.array(texts, pa.binary())],
                                                 ["part", "shard", "doc_id", "at", "ids"])

    shards = spark.read.schema(SHARDS).parquet(folder)
    sizes = shards.select("part", "shard", F.element_at("doc_ends", -1).alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    before = lambda order: F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before(Window.partitionBy(F.lit(0)).orderBy("part")).alias("part_start"))  # one row per partition written
    sizes = sizes.select("part", "shard", before(Window.partitionBy("part").orderBy("shard")).alias("shard_start")).join(parts, "part")
    rows = shards.drop("symbol_ends", "rule_lengths").mapInArrow(decoded, "part int, shard int, doc_id string, at long, ids binary")
    rows = rows.join(F.broadcast(sizes) if sizes.count() < 1_000_000 else sizes, ["part", "shard"])
    return rows.select("doc_id", (F.col("part_start") + F.col("shard_start") + F.col("at")).alias("start"), "ids")


def read_documents(spark: SparkSession, folder: str, doc_ids: list[str], first: int = 0, last: int | None = None, end_id: int = 0) -> DataFrame:
    """(doc_id, ids) of chosen documents, without decoding others of their shards.

    ``first`` and ``last`` choose a range of each document's ids, by default all.  The length
    that each symbol expands to shows where the range lies, so only its symbols are expanded.
    Unknown ids give no rows, and ids that several documents have give one row each.
    """
    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            rules, barrier = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2), row["first_rule"] - 1
            width = np.uint16 if row["first_rule"] + len(rules) <= 2**16 else np.uint32
            symbols = np.frombuffer(row["symbols"], width).astype(np.uint32)
            lengths = np.append(np.ones(row["first_rule"], np.int64), np.frombuffer(row["rule_lengths"], np.uint32))
            for name, start, end in zip(row["doc_ids"], [0, *row["symbol_ends"]], row["symbol_ends"]):
                if name in doc_ids:
                    ends = np.cumsum(lengths[symbols[start:end]])
                    stop = int(ends[-1]) if last is None else min(last, int(ends[-1]))
                    a, b = np.searchsorted(ends, first, "right"), np.searchsorted(ends, stop) + 1
                    skipped = int(ends[a - 1]) if a else 0
                    ids = expand(symbols[start:end][a:b], rules, row["first_rule"])[first - skipped:max(stop, first) - skipped]
                    ids = np.where(ids == barrier, end_id, ids).astype("<u4").tobytes()
                    yield pa.RecordBatch.from_arrays([pa.array([name], pa.string()), pa.array([ids], pa.binary())], ["doc_id", "ids"])

    shards = spark.read.schema(SHARDS).parquet(folder).where(F.arrays_overlap("doc_ids", F.lit(list(doc_ids)).cast("array<string>")))
    return shards.mapInArrow(chosen, "doc_id string, ids binary")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_summary(documents: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of decoded documents."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                            F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files, reads them back and summarises each document."""
    folder = job_folder(spark, "text/tokens")
    write_token_files(read_corpus(spark, data_dir, "documents"), folder, default_tokenizer())
    return token_summary(read_token_files(spark, folder))
