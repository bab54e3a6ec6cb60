"""User-written strategies on the candle stream, with each market's last candles as state.

Candles are accepted in file order, as for the checksum advice: valid, and later than every
accepted candle of their market. The state of a market holds the time of its last accepted
candle and as many of the last ones as the longest window reaches back to, so a restart goes on
where the stream stopped. All strategies share it; each takes as many rows as it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

from barwise.operators.strategies import WINDOW_FIELDS, Strategy, read_answer, registered
from barwise.session import ship_package
from barwise.sources.tables import MARKET
from barwise.streaming.advice import placed_in_files

OUTPUT = ("strategy string, exchange string, asset string, currency string, ts timestamp, candle_id long, "
          "advice string")
STATE = "last_ts timestamp, candles binary"


def accept_later(ts: np.ndarray, last: np.datetime64 | None) -> np.ndarray:
    """Which candles are later than all before them and than ``last``."""
    before = np.concatenate([[np.datetime64(last, "ns") if last is not None else np.datetime64("NaT", "ns")], ts[:-1]])
    return np.isnat(running := np.fmax.accumulate(before)) | (ts > running)


def advise_market(named: dict[str, Strategy]):
    """Stateful step that advises on one market's new candles with every strategy."""
    kept = max((int(s.window_size()) for s in named.values()), default=1) - 1

    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        last, packed = state.get if state.exists else (None, b"")
        earlier = np.frombuffer(packed).reshape(-1, len(WINDOW_FIELDS))
        new = pd.concat(list(batches)).sort_values(["file_path", "row_index"])
        new = new[accept_later(new["ts"].to_numpy("datetime64[ns]"), last)]
        if not len(new):
            return
        data = np.concatenate([earlier, new[WINDOW_FIELDS].to_numpy(float)])
        state.update((new["ts"].iloc[-1].to_pydatetime(), data[max(0, len(data) - kept):].tobytes()))
        for name, strategy in named.items():
            n = int(strategy.window_size())
            # Row i of the data ends the window that starts n - 1 rows before it.
            ends = range(len(earlier), len(data))
            advice = [read_answer(strategy.advice(data[i + 1 - n:i + 1]))[0] if i + 1 >= n else None for i in ends]
            yield pd.DataFrame({"strategy": name, **dict(zip(MARKET, key)), "ts": new["ts"], "candle_id": new["candle_id"],
                                "advice": pd.Series(advice, index=new.index, dtype=object)})

    return step


def live_strategy_advice(candles: DataFrame, named: dict[str, Strategy], names: list[str] | None = None) -> DataFrame:
    """Advice of each named strategy on every accepted candle of the stream; null until its window is full."""
    ship_package(candles.sparkSession)
    columns = [*MARKET, "ts", "candle_id", *WINDOW_FIELDS, "file_path", "row_index"]
    return placed_in_files(candles).select(*columns).groupBy(*MARKET).applyInPandasWithState(
        advise_market(registered(named, names)), OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout)


def start_strategy_stream(candles: DataFrame, named: dict[str, Strategy], table: str, checkpoint: str,
                          names: list[str] | None = None, trigger: dict | None = None):
    """Append the advice to a Parquet table, each row once also across restarts."""
    writer = (live_strategy_advice(candles, named, names).writeStream.outputMode("append").format("parquet")
              .option("path", table).option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
