"""Spelling variants, periodic runs and the URL filter against brute force on small tables.

All texts and URLs are made up for these tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import periodic, spelling, url_filter

SCHEMA = "doc_id long, text string, word string, n long, runs string, host string, rule string"


def table(spark, texts):
    """Documents whose further columns have names that the jobs use themselves."""
    return spark.createDataFrame([(i, text, "w", 1, "r", "h", "x") for i, text in enumerate(texts)], SCHEMA)


# ---- spelling ----

def edits(word, letters):
    """All texts one inserted, deleted or replaced letter away from ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected_variants(counts, least_letters=6, least_count=5, times=5):
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    letters = {c for w in words for c in w}
    near = {w: [x for x in edits(w, letters) if x in words] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-words[x], x), default=None)
        if best and words[best] >= times * words[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w
    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def found_variants(df):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in df.collect()}


@pytest.mark.parametrize("largest", [4096, 4])  # with 4, groups are split down to single letters
def test_variants_match_brute_force(spark, largest, monkeypatch):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (largest,))
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(6, 8))) for _ in range(250)} | {"abcabcabcabcab", "abcabcabcabcabc"}
    counts = {w: draw.choice([3, 5, 6, 30, 31, 200, 1100]) for w in sorted(words)}
    texts = [f"{w.upper() if k % 2 and 'é' not in w else w}, " * n for k, (w, n) in enumerate(counts.items())]
    assert found_variants(spelling.spelling_variants(table(spark, texts))) == expected_variants(counts)


def test_variants_of_odd_texts(spark):
    rows = [None, "", "  \n", "short words ab", "É" * 5_000 + " ", "straße" * 1, "naïveté naïveté" * 10, "İstanbul " * 6]
    counts = {}
    for text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            counts[run] = counts.get(run, 0) + 1
    assert found_variants(spelling.spelling_variants(table(spark, rows))) == expected_variants(counts)
    assert spelling.spelling_variants(table(spark, []).limit(0)).count() == 0


# ---- periodic runs ----

def brute_runs(words):
    n, found = len(words), []
    codes = np.unique(np.array(words or [""]), return_inverse=True)[1][:n]
    for q in range(1, n // 3 + 1):
        edges = np.flatnonzero(np.diff(np.r_[0, codes[:-q] == codes[q:], 0]))
        found += [(int(s), int(e - s + q), q) for s, e in edges.reshape(-1, 2) if e - s + q >= max(24, 3 * q)]
    smallest = lambda run: not any(s <= run[0] and s + m >= run[0] + run[1] and q < run[2] for s, m, q in found)
    return sorted((run for run in found if smallest(run)), key=lambda run: (run[0], run[2]))


def test_runs_match_brute_force(spark):
    draw = random.Random(2)
    texts = [None, "", " \t\n", "a " * 23, "a " * 24, "a\u00a0b " * 30, "x " + "a b c " * 4_000]
    for _ in range(150):
        words = []
        while len(words) < draw.randint(1, 400):
            unit = [draw.choice("ab" if draw.random() < 0.5 else "abcdefgh") for _ in range(draw.choice([1, 2, 3, 5, 8, 9, 16, 17, 31, 40]))]
            words += (unit * draw.randint(1, 6))[:draw.randint(1, 200)]
        texts.append(" ".join(words))
    rows = periodic.with_periodic_runs(table(spark, texts)).select("doc_id", "word", "runs", "collapsed").collect()
    assert len(rows) == len(texts) and {r["word"] for r in rows} == {"w"}
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]] or "")
        runs = brute_runs(words)
        assert [tuple(run) for run in row["runs"]] == runs
        repeated = {i for s, m, q in runs for i in range(s + q, s + m)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_report_names_the_strongest_run(spark):
    texts = ["a b " * 15 + "x " + "c " * 30, "one two", None]
    first, plain, none = periodic.run_report(table(spark, texts)).orderBy("doc_id").collect()
    assert (first["n_runs"], first["start"], first["length"], first["period"], first["exponent_milli"]) == (2, 31, 30, 1, 30_000)
    assert plain["n_runs"] == none["n_runs"] == 0 and plain["start"] is None and len(none["collapsed_sha256"]) == 64
    assert periodic.run_report(table(spark, texts).limit(0)).count() == 0


# ---- URLs ----

def test_url_parts_and_rules(spark):
    urls = {"HTTP://WWW.Example.NET/en/a?b#c": ("www.example.net", "/en/a", "example.net/en/", "allow"),
            "https://a.net/x://y": ("a.net", "/x://y", "net/", "block"), "https://a.net": ("a.net", "", None, None),
            "ftp://internet/": ("internet", "/", None, None), "http://fr.example.com/de/1": ("fr.example.com", "/de/1", "example.com/de/", "block"),
            "http://org/fr/": ("org", "/fr/", "org/fr/", "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
            "x://É.COM\n/a\nb?c": ("É.com\n", "/a\nb", None, None), "://": ("", "", None, "allow")}
    model = url_filter.fit_url_classifier(url_filter.labelled_urls(spark))
    rows = url_filter.judged(table(spark, list(urls)), url_filter.RULES, model, "text").collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path, rule, verdict = urls[row["text"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if verdict else row["verdict"] in ("allow", "block")


def test_classifier_judges_held_out_urls(spark):
    labelled = url_filter.labelled_urls(spark)
    right = total = 0
    for part in range(3):
        # a blocked and an allowed site that differ in name only are held out together
        held_out = F.pmod(F.xxhash64(F.regexp_replace("url", r"://(www\.|blog\.|m\.)?[^.]*", "")), F.lit(3)) == part
        model = url_filter.fit_url_classifier(labelled.where(~held_out))
        rows = url_filter.judged(labelled.where(held_out).withColumnRenamed("verdict", "truth"), [], model, block_from=0.5).collect()
        right, total = right + sum(r["truth"] == r["verdict"] for r in rows), total + len(rows)
    assert total == labelled.count() and right >= 0.75 * total


def test_one_label_teaches_nothing(spark):
    only = url_filter.labelled_urls(spark).where("verdict = 'block'")
    assert url_filter.fit_url_classifier(only) is None
    assert [r["verdict"] for r in url_filter.judged(only.select("url").limit(2), [], None).collect()] == ["allow", "allow"]
