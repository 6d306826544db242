"""Drop lines that a site repeats on many of its pages.

Pages are grouped by host.  A line's ratio is the number of the host's
pages that contain it, divided by all pages of the host; lines beyond a
given ratio (menus, notices, footers) go, wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.components import stored
from lakeshore.sources.tables import read_table

UNSEEN = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
#: Tags that stand within a line; any other tag ends it.
INLINE = r"(?i)</?(?:a|abbr|b|code|em|font|i|mark|s|small|span|strong|sub|sup|u)\b[^>]*>"


def html_lines(html: Column) -> Column:
    """Visible text lines of a page, trimmed, without empty ones."""
    text = F.regexp_replace(F.regexp_replace(html, UNSEEN, "\n"), INLINE, "")
    lines = F.split(F.regexp_replace(text, r"<[^>]*>", "\n"), r"[\r\n]+")
    return F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: line != "")


def drop_boilerplate(pages: DataFrame, ratio: float = 0.3, min_pages: int = 3) -> DataFrame:
    """Remove site boilerplate from pages given as ``page_id``, ``url``, ``lines``.

    Returns per page ``page_id``, ``host``, ``text`` (kept lines, one below
    the other), ``n_lines`` and ``n_dropped``.  A line goes if more than
    ``ratio`` of its host's pages, and at least ``min_pages`` of them,
    contain it; a page counts once however often it repeats a line.  Pages
    whose address names no host are kept whole; null ``lines`` count as none.
    """
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    pages = stored(pages.select("page_id", host.alias("host"), F.coalesce("lines", F.array().cast("array<string>")).alias("lines")), "lines")
    hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    sited = pages.where("host is not null").select("host", hashes.alias("hashes"))
    counts = sited.select("host", F.explode("hashes").alias("line")).groupBy("host", "line").agg(F.count("*").alias("seen"))
    totals = sited.groupBy("host").agg(F.count("*").alias("pages"))
    # A host has at most (mean lines a page / ratio) such lines, so its list
    # stays short however many pages it has.
    common = stored(counts.where(F.col("seen") >= min_pages).join(totals, "host").where(F.col("seen") > ratio * F.col("pages"))
              .groupBy("host").agg(F.collect_list("line").alias("common")), "common")
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("common", F.xxhash64(line))))
    cleaned = pages.join(common, "host", "left").withColumn("kept", kept)
    return cleaned.select("page_id", "host", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("n_lines"),
                          (F.size("lines") - F.size("kept")).alias("n_dropped"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every page without its site's boilerplate."""
    pages = read_table(spark, folder, "pages")
    return drop_boilerplate(pages.select("page_id", "url", html_lines(F.col("html")).alias("lines")))
