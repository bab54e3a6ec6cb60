"""Remove lines that a site repeats on more than a hundredth of its pages.

Menus, cookie notices and footers differ from site to site, so a line's frequency
is judged within its site: pages that contain the line over all pages of the site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.tables import read_text_table, stored


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    """Lines are compared without their outer white space; a blank line has no key."""
    shown = F.btrim(line, F.lit(" \t\n\v\f\r"))
    return F.when(shown != "", F.xxhash64(shown))


def boilerplate_lines(docs: DataFrame, text: str = "text", host: str = "source",
                      max_ratio: float = 0.01, min_pages: int = 5) -> DataFrame:
    """Per host, the keys of the lines found on more than ``max_ratio`` of its pages.

    A line also needs ``min_pages`` pages, or every line of a small site would exceed the
    ratio. A page counts once for a line, however often it repeats it. Few lines can pass:
    lines per page / ``max_ratio`` at most, so one array per host holds them. Null hosts
    have no pages in common and are left out.
    """
    pages = docs.filter(docs[host].isNotNull()).select(docs[host].alias("host"), docs[text].alias("text"))
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    found = (pages.select("host", F.explode(F.array_distinct(F.transform(_lines(F.col("text")), _key))).alias("line"))
             .filter("line is not null").groupBy("host", "line").agg(F.count("*").alias("n"))
             .filter(F.col("n") >= min_pages))
    return (found.join(totals, "host").filter(F.col("n") > max_ratio * F.col("pages"))
            .groupBy("host").agg(F.collect_list("line").alias("boilerplate")))


def drop_boilerplate(docs: DataFrame, text: str = "text", host: str = "source",
                     max_ratio: float = 0.01, min_pages: int = 5) -> DataFrame:
    """``docs`` with the boilerplate lines taken out of ``text``; all rows and other columns stay.

    The remaining lines keep their order and form. A page made of nothing but
    boilerplate stays as it is: it is a copy of other pages rather than a page with a
    frame around it, and dropping it is for near-copy detection to decide. Null texts,
    null hosts and empty tables pass through.
    """
    # Written first, so that Spark knows its size: a small table then reaches the pages
    # without moving them.
    frames = stored(boilerplate_lines(docs, text, host, max_ratio, min_pages).select(
        F.col("host").alias("__host"), F.col("boilerplate").alias("__boilerplate")), "boilerplate")
    lines = _lines(F.col(text))
    rest = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("__boilerplate", _key(line)), F.lit(False)))
    emptied = ~F.exists(rest, lambda line: _key(line).isNotNull())
    cleaned = F.when(F.col("__boilerplate").isNull() | emptied, F.col(text)).otherwise(F.array_join(rest, "\n"))
    return (docs.join(frames, docs[host] == F.col("__host"), "left")
            .withColumn(text, cleaned).select(*docs.columns))


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its source's boilerplate, and how many lines went."""
    docs = read_text_table(spark, folder, "documents").select("doc_id", "source", "text", F.size(_lines(F.col("text"))).alias("n_lines"))
    cleaned = drop_boilerplate(docs)
    return cleaned.select("doc_id", "source", "n_lines",
                          (F.col("n_lines") - F.size(_lines(F.col("text")))).alias("n_dropped"), "text")
