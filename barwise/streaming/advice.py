"""Live checksum advice from the candle stream, with per-market window state.

Candles count in file order: as stored in a file, several files by name. A candle
is accepted only when it is later than every accepted candle of its market; repeats,
revisions and late candles are dropped and change nothing. State per market holds
the last accepted ts, the number of accepted candles and the exact totals of the last
n - 1 of them. There is no timeout: evicting a market would restart its warm-up.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_CEILING, Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from barwise.operators.ingest import candle_reason
from barwise.operators.strategies import CHECKSUM_WINDOW, checksum_word, row_total
from barwise.sources.tables import MARKET

OUTPUT = T.StructType([T.StructField("exchange", T.StringType()), T.StructField("asset", T.StringType()),
                       T.StructField("currency", T.StringType()), T.StructField("ts", T.TimestampType()),
                       T.StructField("candle_id", T.LongType()), T.StructField("advice", T.StringType())])
STATE = T.StructType([T.StructField("last_ts", T.TimestampType()), T.StructField("count", T.LongType()),
                      T.StructField("totals", T.StringType())])


def _word(total: Decimal) -> str:
    m = int(total.to_integral_value(rounding=ROUND_CEILING)) % 3
    return {1: "long", 2: "short"}.get(m, "hold")


def advise_group(n: int):
    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.exists:
            last_ts, count, packed = state.get
            totals = [Decimal(t) for t in packed.split(",")] if packed else []
            last_ts = pd.Timestamp(last_ts) if last_ts is not None else None
        else:
            last_ts, count, totals = None, 0, []
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        pdf = pd.concat(frames).sort_values(["file_path", "row_index"])
        rows = []
        for ts, cid, total in zip(pdf["ts"], pdf["candle_id"], pdf["row_total"]):
            ts = pd.Timestamp(ts)
            if last_ts is not None and ts <= last_ts:
                continue
            totals = (totals + [Decimal(total)])[-n:]
            count += 1
            advice = _word(sum(totals, Decimal(0))) if count >= n else None
            rows.append((*key, ts, int(cid), advice))
            last_ts = ts
        keep = totals[-(n - 1):] if n > 1 else []
        state.update((last_ts.to_pydatetime() if last_ts is not None else None, count,
                      ",".join(str(t) for t in keep)))
        if rows:
            yield pd.DataFrame(rows, columns=[f.name for f in OUTPUT.fields])
    return step


def placed_in_files(candles: DataFrame) -> DataFrame:
    """Valid candles of a table or stream read from files, with their place in those files."""
    return candles.select("*", "_metadata.file_path", "_metadata.row_index").where(candle_reason().isNull())


def in_file_order(candles: DataFrame) -> DataFrame:
    """Valid candles with their place and the exact sum of their fields."""
    return row_total(placed_in_files(candles)).select(*MARKET, "ts", "candle_id", "row_total", "file_path", "row_index")


def batch_advice(candles: DataFrame, n: int = CHECKSUM_WINDOW) -> DataFrame:
    """What the stream must end with, from a table read from files.

    A candle later than all accepted ones is later than all before it, so a running
    maximum finds the accepted candles, and their order is that of ts.
    """
    order = Window.partitionBy(*MARKET).orderBy("file_path", "row_index")
    latest = F.max("ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    accepted = in_file_order(candles).withColumn("latest", latest).where("latest is null or ts > latest")
    last = order.rowsBetween(1 - n, Window.currentRow)
    word = F.when(F.count("*").over(last) == n, checksum_word(F.sum("row_total").over(last)))
    return accepted.withColumn("advice", word).select(*[f.name for f in OUTPUT.fields])


def live_advice(candles: DataFrame, n: int = CHECKSUM_WINDOW) -> DataFrame:
    """Checksum advice per accepted candle, in append mode."""
    valid = in_file_order(candles)
    return valid.groupBy(*MARKET).applyInPandasWithState(
        advise_group(n), OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout)


def start_advice_stream(candles: DataFrame, table: str, checkpoint: str, n: int = CHECKSUM_WINDOW,
                        trigger: dict | None = None):
    """Append advice rows to a Parquet table; the file sink's log makes it exactly-once."""
    from barwise.session import ship_package
    ship_package(candles.sparkSession)
    writer = (live_advice(candles, n).writeStream.outputMode("append").format("parquet")
              .option("path", table).option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
