"""Strategies over sliding windows of candles.

The bundled checksum strategy is evaluated natively: each candle's row total
is an exact decimal, and window totals are window sums, so the advice does
not depend on the order of addition. User-written strategies run in Python
over Arrow batches, one group per market and block of rows; blocks carry the
n - 1 rows before them so no window is cut.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.columns import EXACT, exact

# Candle fields a strategy window holds, in this order, oldest row first.
WINDOW_FIELDS = ["open", "high", "low", "close", "volume", "trades"]

# Default window of the bundled checksum strategy.
CHECKSUM_WINDOW = 5


def row_total(df: DataFrame) -> DataFrame:
    """Exact decimal sum of the six window fields of each candle."""
    total = exact("open") + exact("high") + exact("low") + exact("close") + exact("volume") + \
        F.col("trades").cast("decimal(20,0)")
    return df.withColumn("row_total", total.cast(EXACT))


def checksum_word(total: Column) -> Column:
    """long when ceil(total) mod 3 is 1, short when 2, hold when 0."""
    m = F.pmod(F.ceil(total), F.lit(3))
    return F.when(m == 1, "long").when(m == 2, "short").when(m == 0, "hold")


def checksum_advice(candles: DataFrame, keys: list[str], n: int = CHECKSUM_WINDOW) -> DataFrame:
    """Checksum advice per candle for a fixed window of n rows; NULL until the window fills."""
    w = Window.partitionBy(*keys).orderBy("ts")
    frame = w.rowsBetween(1 - n, Window.currentRow)
    df = (row_total(candles).withColumn("_total", F.sum("row_total").over(frame))
          .withColumn("_rn", F.row_number().over(w)))
    return (df.withColumn("advice", F.when(F.col("_rn") >= n, checksum_word(F.col("_total"))))
              .drop("row_total", "_total", "_rn"))


def window_sums(keys: list[str], n_col: str, sizes: Iterable[int]) -> Column:
    """Sum of row_total over the last n rows, where n varies per row among ``sizes``.

    All frames share one partitioning and ordering, so Spark evaluates them in
    a single window operator over one sort.
    """
    w = Window.partitionBy(*keys).orderBy("ts")
    out = F.lit(None).cast("decimal(38,14)")
    for s in sorted(set(sizes)):
        out = F.when(F.col(n_col) == s, F.sum("row_total").over(w.rowsBetween(1 - s, Window.currentRow))).otherwise(out)
    return out


def checksum_advice_by_size(candles: DataFrame, keys: list[str], n_col: str, sizes: Iterable[int]) -> DataFrame:
    """Checksum advice where the window size is a column (one value per series)."""
    w = Window.partitionBy(*keys).orderBy("ts")
    df = (row_total(candles).withColumn("_total", window_sums(keys, n_col, sizes))
          .withColumn("_rn", F.row_number().over(w)))
    full = F.col("_rn") >= F.col(n_col)
    return (df.withColumn("advice", F.when(full, checksum_word(F.col("_total"))))
              .drop("row_total", "_total", "_rn"))


def trailing_windows(candles: DataFrame, keys: list[str], n_col: str, max_n: int) -> DataFrame:
    """Each candle's last n candles (itself included), oldest first; full windows only."""
    w = Window.partitionBy(*keys).orderBy("ts")
    elem = F.struct("ts", "open", "high", "low", "close", "volume", "trades")
    arr = F.collect_list(elem).over(w.rowsBetween(1 - max_n, Window.currentRow))
    n = F.col(n_col)
    return (candles.withColumn("_arr", arr)
            .where(F.size("_arr") >= n)
            .withColumn("window", F.slice("_arr", F.size("_arr") - n + 1, n))
            .drop("_arr"))


class Strategy:
    """A user strategy: a window size and a function from a window to advice.

    ``advice`` receives a float array of shape (window_size, 6) holding open,
    high, low, close, volume and trades, oldest row first, and returns an
    advice word or a dict with an ``advice`` (or ``action``) key plus extras.
    It must be a pure function of the window, since windows are evaluated in
    parallel on executors.
    """

    LONG, SHORT, HOLD = "long", "short", "hold"

    def window_size(self) -> int:
        raise NotImplementedError

    def advice(self, data: np.ndarray):
        raise NotImplementedError

    def protocol_version(self) -> int:
        return 1


class ChecksumStrategy(Strategy):
    """The bundled demo strategy: ceil of the window total, modulo 3.

    The total is summed in exact decimal arithmetic (values are taken as the
    decimals they print as), so it agrees with the native evaluation.
    """

    def __init__(self, n: int = CHECKSUM_WINDOW):
        self.n = n

    def window_size(self) -> int:
        return self.n

    def advice(self, data: np.ndarray):
        from decimal import ROUND_CEILING, Decimal
        total = sum((Decimal(repr(float(x))) for x in data.ravel()), Decimal(0))
        m = int(total.to_integral_value(rounding=ROUND_CEILING)) % 3
        return {1: self.LONG, 2: self.SHORT}.get(m, self.HOLD)


class TrendStrategy(Strategy):
    """Follow the move from the window's first close to its last."""

    def __init__(self, n: int):
        self.n = n

    def window_size(self) -> int:
        return self.n

    def advice(self, data: np.ndarray):
        first, last = data[0, 3], data[-1, 3]
        return self.LONG if last > first else self.SHORT if last < first else self.HOLD


class BreakoutStrategy(TrendStrategy):
    """Act when the last close leaves the range of all earlier candles in the window."""

    def advice(self, data: np.ndarray):
        last, earlier = data[-1, 3], data[:-1]
        return self.LONG if last > earlier[:, 1].max() else self.SHORT if last < earlier[:, 2].min() else self.HOLD


def read_answer(answer) -> tuple[str | None, str | None]:
    """Advice and extras (as JSON) from what a strategy returned; null advice if it is no known word."""
    if isinstance(answer, str):
        return (answer if answer in (Strategy.LONG, Strategy.SHORT, Strategy.HOLD) else None), None
    if isinstance(answer, dict):
        word = answer.get("advice")
        if word is None:
            word = answer.get("action")
        rest = {k: v for k, v in answer.items() if k not in ("advice", "action")}
        ok = word in (Strategy.LONG, Strategy.SHORT, Strategy.HOLD)
        return (word if ok else None), (json.dumps(rest, sort_keys=True) if rest else None)
    return None, None


ADVICE_SCHEMA = T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("advice", T.StringType()),
                              T.StructField("extras", T.StringType())])


def apply_strategy(candles: DataFrame, strategy: Strategy, keys: list[str], block_rows: int = 50_000) -> DataFrame:
    """Advice of a user strategy for every candle; NULL until its window fills.

    Rows are numbered per series and cut into blocks of ``block_rows``. Each row also
    goes to the later blocks whose first windows reach back to it, however many those
    are, and the blocks are dealt out anew, so one hot series is spread over many tasks.
    """
    from barwise.session import ship_package
    ship_package(candles.sparkSession)
    n = int(strategy.window_size())
    w = Window.partitionBy(*keys).orderBy("ts")
    numbered = candles.select(*keys, "ts", *WINDOW_FIELDS).withColumn("rn", F.row_number().over(w) - 1)
    own = F.floor(F.col("rn") / block_rows)
    last = F.floor((F.col("rn") + n - 1) / block_rows)
    blocks = (numbered.withColumn("block", F.explode(F.sequence(own, last)))
              .withColumn("context", F.col("block") != own).repartition(*keys, "block"))
    schema = T.StructType([*[candles.schema[k] for k in keys], *ADVICE_SCHEMA.fields])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("rn", kind="stable")
        data = pdf[WINDOW_FIELDS].to_numpy(dtype=float)
        rn = pdf["rn"].to_numpy()
        advice, extras = [None] * len(pdf), [None] * len(pdf)
        if len(pdf) >= n:
            views = np.lib.stride_tricks.sliding_window_view(data, (n, data.shape[1]))[:, 0]
            for i, win in enumerate(views):
                advice[i + n - 1], extras[i + n - 1] = read_answer(strategy.advice(win))
        out = pdf[keys + ["ts"]].copy()
        out["advice"], out["extras"] = advice, extras
        # a row's advice needs n - 1 earlier rows; rows numbered below that stay NULL
        out.loc[rn < n - 1, ["advice", "extras"]] = None
        return out[~pdf["context"].to_numpy()]

    return blocks.groupBy(*keys, "block").applyInPandas(run, schema)


NAMED_SCHEMA_FIELDS = [T.StructField("strategy", T.StringType()), T.StructField("window_size", T.IntegerType()),
                       T.StructField("protocol_version", T.IntegerType())]


def registered(named: dict[str, Strategy], names: list[str] | None = None) -> dict[str, Strategy]:
    """The strategies of these names, or all; an unknown name is an error."""
    unknown = [name for name in names or [] if name not in named]
    if unknown:
        raise KeyError(f"no strategy registered under {unknown}")
    return dict(named) if names is None else {name: named[name] for name in names}


def apply_named_strategies(candles: DataFrame, named: dict[str, Strategy], keys: list[str],
                           names: list[str] | None = None) -> DataFrame:
    """Evaluate several named user strategies, each with its own window size,
    in one Python pass per series; rows are tagged with the strategy's name,
    window size and protocol version. Asking for an unknown name is an error.
    """
    from barwise.session import ship_package
    ship_package(candles.sparkSession)
    chosen = registered(named, names)
    schema = T.StructType([*NAMED_SCHEMA_FIELDS, *[candles.schema[k] for k in keys], *ADVICE_SCHEMA.fields])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="stable")
        data = pdf[WINDOW_FIELDS].to_numpy(dtype=float)
        frames = []
        for name, strat in chosen.items():
            n = int(strat.window_size())
            advice, extras = [None] * len(pdf), [None] * len(pdf)
            if len(pdf) >= n:
                views = np.lib.stride_tricks.sliding_window_view(data, (n, data.shape[1]))[:, 0]
                for i, win in enumerate(views):
                    advice[i + n - 1], extras[i + n - 1] = read_answer(strat.advice(win))
            out = pdf[keys + ["ts"]].copy()
            out.insert(0, "protocol_version", int(strat.protocol_version()))
            out.insert(0, "window_size", n)
            out.insert(0, "strategy", name)
            out["advice"], out["extras"] = advice, extras
            frames.append(out)
        return pd.concat(frames, ignore_index=True)

    return candles.select(*keys, "ts", *WINDOW_FIELDS).groupBy(*keys).applyInPandas(run, schema)
