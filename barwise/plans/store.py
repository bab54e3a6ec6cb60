"""A store of clean tables that takes in raw files as they arrive.

Each load reads only files that no load has read before. It adds their rows to the landed
ones and cleans again the days they touch, so that late copies, revised candles and
later answers end up as if all files had come at once. Below the store's folder, by day:

* ``landed/<table>``: the raw rows, by load
* ``clean/<table>``: the rows that later jobs read
* ``rejected/<table>``: one of each rejected row, with the reason
* ``counts/<table>``: what became of the rows

A load that fails is repeated by the next one and replaces what it had written.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwise.operators import ingest
from barwise.session import fresh_path, path_exists, use_utc
from barwise.sources.results import parse_documents
from barwise.sources.tables import SCHEMAS, read_stream, read_table

Cleaner = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def clean_documents(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct parsed result documents, and the rejected ones with their raw body."""
    parsed = parse_documents(raw)
    return parsed.where("reason is null").drop("body", "reason"), parsed.where("reason is not null").drop("doc")


def clean_catalogs(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct catalog snapshots; none is rejected, even without ranges."""
    return raw.dropDuplicates(["dataset_id"]), raw.limit(0).withColumn("reason", F.lit(""))


class Rules(NamedTuple):
    """How a raw table is cleaned. Copies, and rows that compete for a key, must share the day of ``time``."""

    id: str
    time: str
    clean: Cleaner


RULES = {
    "ticks": Rules("tick_id", "ts", partial(ingest.clean_ticks, by_time=True)),
    "candles": Rules("candle_id", "ts", partial(ingest.clean_candles, by_time=True)),
    "advice_log": Rules("signal_id", "ts", ingest.clean_advice),
    "backtest_results": Rules("result_id", "received_at", clean_documents),
    "datasets": Rules("dataset_id", "scanned_at", clean_catalogs),
}
COUNTS = "rows_read long, distinct_rows long, quarantined long, kept long"


def _day(time: str) -> Column:
    return F.coalesce(F.to_date(time), F.date_from_unix_date(F.lit(0))).alias("day")


def _replace_days(rows: DataFrame, path: str, *by: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", *by).parquet(path))


def load_batch(batch: DataFrame, batch_id: int, store: str, name: str) -> None:
    """Land the rows of new files of one table and clean the days they touch."""
    spark, rules, columns = batch.sparkSession, RULES[name], SCHEMAS[name].fieldNames()
    landed = f"{store}/landed/{name}"
    _replace_days(batch.select("*", _day(rules.time), F.lit(batch_id).cast("long").alias("load")), landed, "load")
    stored = spark.read.schema(StructType(list(SCHEMAS[name])).add("day", "date").add("load", "long")).parquet(landed)
    days = [r.day for r in stored.where(F.col("load") == batch_id).select("day").distinct().collect()]
    rows = stored.where(F.col("day").isin(days))
    clean, rejected = rules.clean(rows.select(*columns))
    _replace_days(clean.select("*", _day(rules.time)), f"{store}/clean/{name}")
    _replace_days(rejected.select("*", _day(rules.time)), f"{store}/rejected/{name}")

    def written(kind: str, count: str) -> DataFrame:
        table = spark.read.schema("day date").parquet(f"{store}/{kind}/{name}")
        return table.where(F.col("day").isin(days)).groupBy("day").agg(F.count("*").alias(count))

    counts = rows.groupBy("day").agg(F.count("*").alias("rows_read"), F.count_distinct(rules.id).alias("distinct_rows"))
    _replace_days(counts.join(written("rejected", "quarantined"), "day", "left").join(written("clean", "kept"), "day", "left")
                  .fillna(0), f"{store}/counts/{name}")


def refresh(spark: SparkSession, folder: str, store: str) -> None:
    """Take the files below ``folder`` that are new since the last call into ``store``."""
    use_utc(spark)
    loads = [(read_stream(spark, folder, name).writeStream.option("checkpointLocation", f"{store}/progress/{name}")
              .foreachBatch(partial(load_batch, store=store, name=name)).trigger(availableNow=True).start()) for name in RULES]
    for load in loads:
        load.awaitTermination()


def account(spark: SparkSession, store: str) -> DataFrame:
    """What became of all rows loaded so far, one row per raw table.

    rows_read = repeats + quarantined + superseded + kept.
    """
    def of_table(name: str) -> DataFrame:
        total = {c: F.coalesce(F.sum(c), F.lit(0)) for c in ("rows_read", "distinct_rows", "quarantined", "kept")}
        return spark.read.schema(COUNTS).parquet(f"{store}/counts/{name}").agg(
            F.lit(name).alias("source_table"), total["rows_read"].alias("rows_read"),
            (total["rows_read"] - total["distinct_rows"]).alias("repeats"), total["quarantined"].alias("quarantined"),
            (total["distinct_rows"] - total["quarantined"] - total["kept"]).alias("superseded"), total["kept"].alias("kept"))

    return reduce(DataFrame.unionByName, map(of_table, RULES))


def is_store(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/clean")


def clean_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Clean rows of a table: read from ``folder`` if it is a store, otherwise cleaned from its raw files."""
    if not is_store(spark, folder):
        rules = RULES[name].clean
        return (rules.func if isinstance(rules, partial) else rules)(read_table(spark, folder, name))[0]
    use_utc(spark)
    schema = RULES[name].clean(spark.createDataFrame([], SCHEMAS[name]))[0].schema
    return spark.read.schema(schema).parquet(f"{folder}/clean/{name}").select(*schema.fieldNames())


def refresh_store(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Clean the new files of all raw tables into one store and account for every raw row."""
    store = store or fresh_path(spark, "store")
    refresh(spark, folder, store)
    return account(spark, store)
