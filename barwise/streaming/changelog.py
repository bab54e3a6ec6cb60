"""An upsert table for stream sinks, kept as a changelog of micro-batches.

Each micro-batch writes its changed rows into its own ``batch_id=<n>``
partition, replacing that partition if the batch is replayed after a
failure, so writes are idempotent. The current table is the row of the
greatest batch per key. A compaction job may rewrite the log at any time.

Where a new input can also undo rows, a batch replaces whole series: it writes all rows
that a series now has, and notes the series in a second log. A series whose rows are all
gone is in that log alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows (replacing a replayed batch)."""
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def _read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(path)


def read_batch(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows that one micro-batch wrote."""
    return _read_log(spark, path, schema).where(F.col("batch_id") == batch_id).drop("batch_id")


def read_current(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The current table: for each key, the row written by the latest batch."""
    log = _read_log(spark, path, schema)
    cols = [f.name for f in schema.fields]
    latest = (log.groupBy(*keys)
              .agg(F.max_by(F.struct(*[c for c in cols if c not in keys]), F.col("batch_id")).alias("r")))
    return latest.select(*keys, "r.*").select(*cols)

def write_series(rows: DataFrame, series: DataFrame, path: str, batch_id: int) -> None:
    """Replace the rows of each of ``series``; the note comes last, so readers never see half a batch."""
    write_batch(rows, f"{path}/rows", batch_id)
    write_batch(series, f"{path}/series", batch_id)


def read_series(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The current table: for each series, the rows of the latest batch that replaced it."""
    noted = _read_log(spark, f"{path}/series", T.StructType([schema[k] for k in keys]))
    latest = noted.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return _read_log(spark, f"{path}/rows", schema).join(latest, [*keys, "batch_id"]).select(*schema.fieldNames())


def compact(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], out: str) -> DataFrame:
    """Write the current table of a changelog to ``out`` as one plain table.

    The log itself is left as it is; readers switch to ``out`` once written.
    """
    read_current(spark, path, schema, keys).write.mode("overwrite").parquet(out)
    return spark.read.schema(schema).parquet(out)
