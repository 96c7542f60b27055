"""The text jobs against brute force on small corpora, with odd rows.

All texts, addresses, numbers and keys are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelcast.llm import (contamination, credentials, fingerprints, mixing, near_copies, personal_data, quality, similar,
                           site_lines, tokens)

SCHEMA = "doc_id long, text string, source string, lang string, mix string, bucket long"
WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "n r st l m x".split()]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def corpus(spark, rows):
    """Documents whose further columns have names that the jobs use themselves."""
    return spark.createDataFrame([(i, t, s, "en", "x", 1) for i, t, s in rows], SCHEMA)


def odd_rows():
    long = prose(0, 30_000)
    return [(1, None, "a"), (2, "", None), (3, " \n\t ", "a"), (4, "one two", "b"), (4, "one two", "b"), (5, "One  two", "b"),
            (None, prose(1, 60), "c"), (6, prose(1, 60), "a"), (7, long, "a"), (8, long + " end", "é"), (9, "ünï çödé 😀 " * 30, None)]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_brute_force(spark):
    draw = random.Random(3)
    texts = {}
    for group in range(6):
        base = prose(100 + group, 80).split()
        for _ in range(12):
            words = list(base)
            for at in draw.sample(range(80), draw.randrange(5)):
                words[at] = draw.choice(WORDS)
            texts[len(texts) + 10] = " ".join(words)
    root = {i: i for i in texts}
    find = lambda i: i if root[i] == i else find(root[i])
    for i in texts:
        for j in range(10, i):
            a, b = shingles(texts[i]), shingles(texts[j])
            if 100 * len(a & b) >= 75 * len(a | b):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    found = near_copies.near_copies(corpus(spark, [(i, t, "s") for i, t in texts.items()])).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: find(i) for i in texts}


def _classes(n, links):
    """Which of ``n`` numbers are connected, as the least number of each one's class."""
    least = list(range(n))
    for _ in range(n):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_roots_of_a_bucket_join_like_all_its_pairs():
    rng = np.random.default_rng(0)
    for _ in range(100):
        n = int(rng.integers(2, 30))
        base = rng.integers(0, 60, 30)
        changed = [np.where(rng.random(30) < rng.choice([0.05, 0.1, 0.2]), rng.integers(0, 200, 30), base) for _ in range(n)]
        sets = [set(c[:rng.integers(20, 31)].tolist()) for c in changed]
        roots = rng.integers(0, n, n).tolist()
        table = pa.table({"item": list(map(str, range(n))), "root": list(map(str, roots)),
                          "shingles": pa.array([sorted(s) for s in sets], pa.list_(pa.int64()))})
        found = similar.joined_roots(table, 0.75)
        found = [(int(a), int(b)) for a, b in zip(found["a"].to_pylist(), found["b"].to_pylist())]
        every = [(a, b) for a in range(n) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
        same_root = [(a, b) for a in range(n) for b in range(a) if roots[a] == roots[b]]
        assert {(max(p), min(p)) for p in found} <= set(every)
        assert len(found) < len(set(roots))
        assert _classes(n, found + same_root) == _classes(n, every + same_root)


def test_near_copies_of_odd_rows(spark):
    rows = near_copies.near_copies(corpus(spark, odd_rows())).collect()
    assert len(rows) == 11
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows}
    assert found[1] == (0, 1, True) and found[2] == (0, 2, True) and found[3] == (0, 3, True)
    assert found[5] == (1, 4, False) and found[8][1:] == (7, False) and found[None][1:] == (6, False)
    left = near_copies.without_near_copies(corpus(spark, odd_rows()))
    assert left.columns == SCHEMA.replace(",", "").split()[::2] and left.count() == 8


def test_mix_meets_targets(spark):
    rows = [(i, prose(i, 5 + i % 40), "abc"[i % 3] if i % 10 else None) for i in range(300)] + odd_rows()
    docs = corpus(spark, rows)
    mixed = mixing.mixed(docs, mixing.cycled_weights(docs)).select("source", "mix.*").collect()
    taken, target = {}, {}
    for r in mixed:
        n = r["size"] * r["times"] + round(r["size"] * r["part"])
        assert n <= 2 * r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + n
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in mixed))
    assert all(abs(taken[s] - target[s]) <= 2 for s in taken)
    texts = mixing.repeated(docs, mixing.cycled_weights(docs))
    assert texts.columns == docs.columns
    words = texts.select(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0]
    assert words == sum(taken.values())


def test_benchmark_leaks(spark):
    item, brief = prose(70, 20), "seven brief words"
    rows = [(1, f"{prose(1, 40)} {item.upper()} {prose(2, 30)}", "a"), (2, f"{prose(3, 500)} {' '.join(item.split()[3:16])}", "a"),
            (3, " ".join(item.split()[:12]), "a"), (4, f"so {brief}, then", "a")] + odd_rows()
    items = spark.createDataFrame([(1, item), (2, brief), (3, None), (4, "?!")], "item_id int, text string")
    found = {r["doc_id"]: (r["n_hit"], r["items"], r["contaminated"]) for r in contamination.contamination(corpus(spark, rows[:4]), items).collect()}
    assert found == {1: (20, ["1"], True), 2: (13, ["1"], False), 3: (0, [], False), 4: (3, ["2"], True)}
    assert contamination.without_contaminated(corpus(spark, rows), items).count() == len(rows) - 2


def test_personal_data_spans(spark):
    text = "é mail an.na@mail.example.com or +1 (555) 010-9999, host 10.0.0.256 and 10.0.0.25; card 4111 1111 1111 1111 not 4111111111111112"
    row = personal_data.personal_data(corpus(spark, [(1, text, "a"), (2, None, "a")])).where("doc_id = 1").first()
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in row["base"]] == [
        ("email", "an.na@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


def test_personal_data_learns_from_every_candidate(spark):
    span = "struct<start: bigint, end: bigint, value: string, before: string>"
    base = F.transform(F.sequence(F.lit(1), F.lit(12_000)), lambda i: F.struct(F.lit(0).alias("start"), F.lit(9).alias("end"), F.concat(i, F.lit("@x.example.com")).alias("value"), F.lit("").alias("before")))
    wide = F.transform(F.sequence(F.lit(1), F.lit(15_000)), lambda i: F.struct(F.lit(0).alias("start"), F.lit(9).alias("end"), (i + 5_550_000).cast("string").alias("value"), F.lit("no ").alias("before")))
    found = spark.range(2).select(F.col("id").alias("row"), base.cast(f"array<{span}>").alias("base"), wide.cast(f"array<{span}>").alias("wide"))
    counts = personal_data._examples(found).groupBy("label").agg(F.sum("n").alias("n")).collect()
    assert {r["label"]: r["n"] for r in counts} == {1.0: 2 * 2 * 12_000, 0.0: 2 * 15_000}


def test_many_matches_keep_their_positions(spark):
    text = " ".join(f"u{i}@x.example.com" for i in range(500))
    row = personal_data.personal_data(corpus(spark, [(1, text, "a")])).first()
    assert [(s["start"], s["end"]) for s in row["base"]] == [m.span() for m in re.finditer(r"\S+", text)]


def test_tokens_of_few_owners_are_live(spark):
    shared, own = "Zx81Qw72Er63Ty54Ui45Op36", "Mn19Bv28Cx37Zl46Kj55Hg64"
    rows = [(i, f"key {shared} password = 'abcdef123456'", f"owner{i}") for i in range(5)] + [(9, f"só {own}", "owner9"), (10, None, None)]
    docs = corpus(spark, rows).withColumns({"owner": F.col("source"), "repository": F.col("source")})
    found = {r["doc_id"]: r for r in credentials.credentials(docs).collect()}
    assert [(s["kind"], s["start"], s["live"]) for s in found[9]["spans"]] == [("token", 3, True)]
    assert [(s["kind"], s["live"]) for s in found[1]["spans"]] == [("assign", False)] and found[10]["spans"] == []


def test_quality_rejects_what_good_examples_lack(spark):
    rows = [(i, prose(i, 80), "a") for i in range(400)]
    rows += [(1000 + i, prose(i, 60) + " vile" * 1 + " grim nasty vile grim nasty", "a") for i in range(80)] + [(2000, None, "a"), (2001, "", "a")]
    good = spark.createDataFrame([(i,) for i in range(0, 300)], "doc_id long")
    found = {r["doc_id"]: r["keep"] for r in quality.selected(corpus(spark, rows), good).collect()}
    held_out = range(300, 400)
    assert sum(found[i] for i in held_out) >= 97 and sum(found[1000 + i] for i in range(80)) <= 4 and found[2000] and found[2001]


def test_quality_holds_with_a_large_vocabulary(spark):
    draw = random.Random(9)
    rows = [(i, " ".join(f"{draw.getrandbits(40):x}" for _ in range(500)), "a") for i in range(3000)]
    rows += [(5000 + i, prose(i, 60) + " vile grim nasty", "a") for i in range(20)] + [(6000 + i, prose(100 + i, 60), "a") for i in range(200)]
    docs = corpus(spark, rows)
    good = docs.where("doc_id < 2400 or doc_id >= 6000").select("doc_id")
    found = {r["doc_id"]: r["keep"] for r in quality.selected(docs, good).collect()}
    assert sum(found[5000 + i] for i in range(20)) <= 1 and sum(found[i] for i in range(3000)) >= 2950


def test_quality_weights_are_the_same_when_joined(spark):
    rows = corpus(spark, odd_rows()).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    known = [int(f) for f in quality.features("one two " + prose(1, 60), 3)]
    values = spark.createDataFrame([(f, -1.0 - k) for k, f in enumerate(dict.fromkeys(known))], "feature long, value double")
    sent, joined = (sorted((str(r["doc_id"]), r["text_hash"], round(r["weight"], 9)) for r in quality.weighed(rows, values, 3, limit).collect())
                    for limit in (2**20, 0))
    assert sent == joined and len(sent) == len(odd_rows()) and any(w < 0 for _, _, w in sent)


def test_site_lines(spark):
    page = "<html><head><script>var t='</p>';</script></head><nav><a>Home</a></nav><p>{}<br>more <b>bold</b></p><!-- ad --></html>"
    rows = [(i, f"https://site.example.org/{i}", page.format(f"text {i}")) for i in range(6)] + [(7, None, None), (8, "https://other.example.org/", page.format("a"))]
    found = {r["page_id"]: (r["text"], r["n_dropped"]) for r in site_lines.without_site_lines(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == ("text 3", 2) and found[7] == ("", 0) and found[8] == ("Home\na\nmore bold", 0)


def test_fingerprint_likeness_is_exact(spark):
    texts = [None, "", "a", "\n".join(map(str, range(500))), "\n".join(map(str, range(250, 900))), "\n".join(map(str, range(500, 520)))]
    pairs = [(i, j, a, b) for i, a in enumerate(texts) for j, b in enumerate(texts)]
    df = spark.createDataFrame(pairs, "i int, j int, a string, b string")
    df = df.select("i", "j", fingerprints.digests(F.col("a")).alias("a"), fingerprints.digests(F.col("b")).alias("b"))
    for r in fingerprints.with_likeness(df, "a", "b", "near").collect():
        a, b = ({p for p in (texts[k] or "").split("\n") if p} for k in (r["i"], r["j"]))
        assert r["near"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_token_grammar_round_trip():
    draw = np.random.default_rng(2)
    ids = np.append(np.concatenate([np.tile(draw.integers(0, 99, 7), 40), np.zeros(33, np.int64), draw.integers(0, 9, 5000)]), 100).astype(np.uint32)
    short, rules = tokens.repair(ids, 101, 100)
    assert len(short) < 0.6 * len(ids) and np.array_equal(tokens.expand(short, rules, 101), ids)
    assert tokens.rule_lengths(rules, 101)[short[short > 100] - 101].sum() + (short <= 100).sum() == len(ids)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_files_hold_the_tokenizers_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    rows = odd_rows() + [(20, "don't  stop\n \n now <|endoftext|>", "a"), (21, "x\0 y", "a"), (22, "tab\t end ", "a"),
                         (23, "a b <|endoftext|> c", "a"), (24, "x<|endoftext|>y z", "a")]
    folder = str(tmp_path / "tokens")
    tokens.write_token_files(corpus(spark, rows), folder, tokens.default_tokenizer())
    found = sorted((r["start"], r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in tokens.read_token_files(spark, folder).collect())
    expected = {(None if i is None else str(i), tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [0])) for i, t, _ in rows}
    assert {(i, tuple(ids)) for _, i, ids in found} == expected and len(found) == len(rows)
    assert [start for start, _, _ in found] == np.cumsum([0] + [len(ids) for _, _, ids in found])[:-1].tolist()
    assert [i for _, i, _ in found] == sorted([i for _, i, _ in found], key=lambda i: int(i or -1))
    whole = {i: ids for _, i, ids in found}
    for first, last in ((0, None), (3, 9), (29_990, None), (5, 5), (10**6, None)):
        some = tokens.read_documents(spark, folder, ["7", "24", "2", "no such"], first, last).collect()
        assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in some} == {i: whole[i][first:last] for i in ("7", "24", "2")}
