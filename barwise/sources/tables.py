"""Declared schemas of the input tables and their readers.

Every table is read with the schema below, never an inferred one, so that a
stray file cannot change a column's type. A market is the triple
(exchange, asset, currency), compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.session import use_utc

MARKET = ["exchange", "asset", "currency"]

_S, _L, _D, _I, _TS, _B = (T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(),
                          T.TimestampType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TICKS = _schema(("tick_id", _L), ("exchange", _S), ("asset", _S), ("currency", _S), ("ts", _TS),
                ("seq", _L), ("price", _D), ("size", _D), ("side", _S), ("received_at", _TS))

CANDLES = _schema(("candle_id", _L), ("exchange", _S), ("asset", _S), ("currency", _S), ("ts", _TS),
                  ("open", _D), ("high", _D), ("low", _D), ("close", _D), ("volume", _D), ("vwp", _D),
                  ("trades", _L))

RANGE = T.StructType([T.StructField("from", _L, True), T.StructField("to", _L, True)])

DATASETS = _schema(("dataset_id", _L), ("scanned_at", _TS), ("exchange", _S), ("asset", _S),
                   ("currency", _S), ("ranges", T.ArrayType(RANGE, True)))

RUNS = _schema(("run_id", _L), ("created_at", _TS), ("exchange", _S), ("asset", _S), ("currency", _S),
               ("candle_size", _I), ("strategy", _S), ("params", _S), ("date_start", _S),
               ("date_end", _S), ("history", _I), ("fee_maker", _D), ("fee_taker", _D),
               ("fee_using", _S), ("slippage", _D), ("asset0", _D), ("currency0", _D),
               ("risk_free", _D))

BACKTEST_RESULTS = _schema(("result_id", _L), ("run_id", _L), ("exchange", _S), ("asset", _S),
                           ("currency", _S), ("candle_size", _I), ("received_at", _TS), ("body", _S))

ADVICE_LOG = _schema(("signal_id", _L), ("exchange", _S), ("asset", _S), ("currency", _S),
                     ("strategy", _S), ("candle_size", _I), ("ts", _TS), ("received_at", _TS),
                     ("response", _S))

STRATEGIES = _schema(("name", _S), ("kind", _S), ("window_size", _I), ("protocol_version", _I),
                     ("params", _S), ("registered_at", _TS))

EVENTS = _schema(("event_id", _L), ("ts", T.TimestampNTZType()), ("user_id", _L), ("event_type", _S),
                 ("value", _D), ("props", _S))

ORDERS = _schema(("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
                 ("o_orderdate", T.TimestampNTZType()), ("o_orderpriority", _S))

SCHEMAS: dict[str, T.StructType] = {
    "ticks": TICKS, "candles": CANDLES, "datasets": DATASETS, "runs": RUNS,
    "backtest_results": BACKTEST_RESULTS, "advice_log": ADVICE_LOG, "strategies": STRATEGIES,
    "events": EVENTS, "orders": ORDERS,
}


def table_path(folder: str, name: str) -> str:
    """Tables are stored as ``<folder>/<name>.parquet`` (a file or a folder of parts)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Zone-less timestamps of the shared tables are read as they are stored and
    turned into UTC instants, so every table speaks the same time type.
    """
    use_utc(spark)
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    for field in schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            df = df.withColumn(field.name, F.col(field.name).cast(_TS))
    return df


def read_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read an input table as a file stream: every new part file is a new arrival.

    The table may be one file, several files that start with its name, or a folder.
    """
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
