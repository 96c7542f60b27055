"""Boilerplate of web sites: lines that a large share of a host's pages contain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import kept, read_corpus, small_side

UNSEEN = r"(?is)<(?:(script|style)\b.*?</\1\s*>|!--.*?-->)"
BLOCKS = r"(?i)</?(?:p|br|div|li|ul|ol|h[1-6]|tr|td|table|nav|article|section|header|footer|title|head|body)\b[^>]*>"


def page_lines(html: Column) -> Column:
    """The visible lines of a page: block tags end a line, other tags vanish."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), UNSEEN, "")
    text = F.regexp_replace(F.regexp_replace(text, BLOCKS, "\n"), "<[^>]*+>", "")
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r\f\x0b"))), lambda line: line != "")


def without_site_lines(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                       most_share: float = 0.2, least_pages: int = 5) -> DataFrame:
    """One row per row of ``pages``: page_id, host, text, n_lines and n_dropped.

    A line is dropped when at least ``most_share`` of its host's pages contain it; hosts with
    fewer than ``least_pages`` pages keep all.  Pages whose URL names no host form a host of
    their own; null pages have no lines.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_column, r"^[^/]*//(?:[^/@]*@)?([^/:?#]+)", 1), F.lit("")))
    rows = kept(pages.select(F.col(id_column).alias("page_id"), host.alias("host"), page_lines(F.col(html_column)).alias("lines")), "lines")
    totals = kept(rows.groupBy("host").agg(F.count("*").alias("pages")), "hosts")
    lines = rows.select("host", F.explode(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))).alias("line"))
    seen = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where("n > 1")
    often = (F.col("n") >= most_share * F.col("pages")) & (F.col("pages") >= least_pages)
    # at most (lines per page) / most_share lines of a host can be that frequent
    common = seen.join(totals, "host").where(often).groupBy("host").agg(F.collect_list("line").alias("common"))
    rows = rows.join(small_side(kept(common, "common"), 1024), "host", "left")
    rows = rows.withColumn("own", F.array_intersect(F.transform("lines", lambda line: F.xxhash64(line)), F.coalesce("common", F.expr("cast(array() as array<bigint>)"))))
    stay = F.filter("lines", lambda line: ~F.array_contains("own", F.xxhash64(line)))
    rows = rows.select("page_id", "host", stay.alias("stay"), F.size("lines").cast("long").alias("n_lines"))
    return rows.select("page_id", "host", F.array_join("stay", "\n").alias("text"), "n_lines", (F.col("n_lines") - F.size("stay")).alias("n_dropped"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every page without its site's boilerplate."""
    return without_site_lines(read_corpus(spark, data_dir, "pages"))
