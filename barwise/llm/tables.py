"""Reading the text tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barwise.session import fresh_path, shared_dir
from barwise.sources.tables import table_path

_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the text tables, its columns cast to the types used here."""
    df = spark.read.parquet(table_path(folder, name))
    schema = T.StructType.fromDDL(_SCHEMAS[name])
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    Later steps then start from files every executor can reach, so a lost
    executor costs no recomputation. The folder is new on every call.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of a small state table between iterations."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
