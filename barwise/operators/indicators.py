"""Indicators over each run's candles: warm-up trimming, MACD and the
threshold signal on its histogram."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.json import json_number, json_object

# Defaults of the MACD strategy: EMA spans and the histogram thresholds.
MACD_DEFAULTS = {"short": 10, "long": 21, "signal": 9}
THRESHOLD_DEFAULTS = {"up": 0.025, "down": -0.025, "persistence": 1}
DEFAULT_HISTORY = 200


def whole_at_least_one(x: Column, default: int) -> Column:
    """A whole number from 1 on, as a double so that no setting is too large, or the default."""
    return F.when((x >= 1) & (x == F.rint(x)), x).otherwise(F.lit(float(default)))


def macd_params(params: str = "params") -> list[Column]:
    """short, long and signal spans from a params document, with defaults."""
    obj = json_object(params)
    return [whole_at_least_one(json_number(obj, f"$.{k}"), d).alias(f"span_{k}") for k, d in MACD_DEFAULTS.items()]


def threshold_params(params: str = "params") -> list[Column]:
    """up, down and persistence from params.thresholds, with defaults."""
    obj = json_object(params)
    up = F.coalesce(json_number(obj, "$.thresholds.up"), F.lit(THRESHOLD_DEFAULTS["up"]))
    down = F.coalesce(json_number(obj, "$.thresholds.down"), F.lit(THRESHOLD_DEFAULTS["down"]))
    p = json_number(obj, "$.thresholds.persistence")
    whole = F.when(p == F.rint(p), p).otherwise(F.lit(float(THRESHOLD_DEFAULTS["persistence"])))
    persistence = F.greatest(whole, F.lit(1.0))
    return [up.alias("up"), down.alias("down"), persistence.alias("persistence")]


def trim_warmup(candles: DataFrame, history: Column, key: str = "run_id") -> DataFrame:
    """Number each series' candles from 1 and keep those after the warm-up.

    ``history`` is the warm-up length per row (NULL means the default of 200,
    negative means 0).
    """
    w = Window.partitionBy(key).orderBy("ts")
    h = F.greatest(F.coalesce(history, F.lit(DEFAULT_HISTORY)), F.lit(0))
    return (candles.withColumn("candle_index", F.row_number().over(w).cast("long"))
            .where(F.col("candle_index") > h))


def ema(x: np.ndarray, span: float) -> np.ndarray:
    """Exponential moving average seeded with the first value: e += a * (x - e), a = 2 / (span + 1)."""
    return pd.Series(x).ewm(span=span, adjust=False).mean().to_numpy()


MACD_SCHEMA = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("ts", T.TimestampType()),
                            T.StructField("close", T.DoubleType()), T.StructField("ema_short", T.DoubleType()),
                            T.StructField("ema_long", T.DoubleType()), T.StructField("macd", T.DoubleType()),
                            T.StructField("signal", T.DoubleType()), T.StructField("hist", T.DoubleType())])


SPANS = ["span_short", "span_long", "span_signal"]
STATE = ["ema_short", "ema_long", "signal"]


def macd_from(close: np.ndarray, spans: list[float], state: np.ndarray) -> np.ndarray:
    """Columns ema_short, ema_long and signal over ``close``, going on from the ``state`` before it."""
    def go_on(x: np.ndarray, span: float, before: float) -> np.ndarray:
        return ema(np.concatenate([[before], x]), span)[1:]

    short, long = (go_on(close, span, before) for span, before in zip(spans[:2], state))
    return np.stack([short, long, go_on(short - long, spans[2], state[2])], axis=1)


def _seed(close: float) -> np.ndarray:
    """State before a series: its averages start at the first value, and its signal at their difference."""
    return np.array([close, close, 0.0])


def _macd_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ts", kind="stable")
    close = pdf["close"].to_numpy(dtype=float)
    state = pdf[STATE].iloc[0].to_numpy(dtype=float) if "signal" in pdf else _seed(close[0])
    values = macd_from(close, [float(pdf[c].iloc[0]) for c in SPANS], state)
    line = values[:, 0] - values[:, 1]
    return pd.DataFrame({"run_id": pdf["run_id"].to_numpy(), "ts": pdf["ts"].to_numpy(), "close": close,
                         "ema_short": values[:, 0], "ema_long": values[:, 1], "macd": line, "signal": values[:, 2],
                         "hist": line - values[:, 2]})


def _block_effect(pdf: pd.DataFrame) -> pd.DataFrame:
    """What a block does to the state before it: a matrix and a shift, as all averages are linear."""
    pdf = pdf.sort_values("ts", kind="stable")
    close, spans = pdf["close"].to_numpy(dtype=float), [float(pdf[c].iloc[0]) for c in SPANS]
    nothing = np.zeros(len(close))
    matrix = [macd_from(nothing, spans, unit)[-1] for unit in np.eye(3)]
    return pd.DataFrame({"run_id": pdf["run_id"].iloc[:1], "block": pdf["block"].iloc[:1], "close": close[:1],
                         "effect": [np.concatenate([*matrix, macd_from(close, spans, np.zeros(3))[-1]])]})


def _block_states(pdf: pd.DataFrame) -> pd.DataFrame:
    """The state before each block of one series, from the effects of all its blocks."""
    pdf = pdf.sort_values("block")
    states = [_seed(pdf["close"].iloc[0])]
    for effect in pdf["effect"].iloc[:-1]:
        states.append(states[-1] @ np.reshape(effect[:9], (3, 3)) + effect[9:])
    return pdf[["run_id", "block"]].assign(**dict(zip(STATE, np.transpose(states))))


def macd(candles: DataFrame, block: str | None = None) -> DataFrame:
    """MACD per run over closes in ts order, warm-up included.

    ``candles`` carries run_id, ts, close and the spans span_short, span_long
    and span_signal. The EMA is a recursion no window frame expresses, so each
    run's series goes through one pandas call; only the needed columns cross to Python.
    With ``block``, a column that rises with ts, each block of a series is a task of its own.
    """
    from barwise.session import ship_package
    ship_package(candles.sparkSession)
    cols = candles.select("run_id", "ts", "close", *SPANS, *([F.col(block).cast("long").alias("block")] if block else []))
    if not block:
        return cols.groupBy("run_id").applyInPandas(_macd_group, MACD_SCHEMA)
    effects = cols.groupBy("run_id", "block").applyInPandas(
        _block_effect, "run_id long, block long, close double, effect array<double>")
    states = effects.groupBy("run_id").applyInPandas(
        _block_states, "run_id long, block long, " + ", ".join(f"{name} double" for name in STATE))
    return cols.join(states, ["run_id", "block"]).groupBy("run_id", "block").applyInPandas(_macd_group, MACD_SCHEMA)


def threshold_signal(rows: DataFrame, key: str = "run_id") -> DataFrame:
    """long when hist > up on this and the previous persistence - 1 candles,
    short when hist < down on all of them, otherwise hold.

    The length of the current streak above (below) the threshold is the row
    number minus the row number of the last row outside it, both running
    window values over one sort.
    """
    w = Window.partitionBy(key).orderBy("ts")
    wc = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rn = F.row_number().over(w)
    above = F.coalesce(F.col("hist") > F.col("up"), F.lit(False))
    below = F.coalesce(F.col("hist") < F.col("down"), F.lit(False))
    out = rows.withColumn("_rn", rn)
    out = (out.withColumn("_up", F.col("_rn") - F.coalesce(F.max(F.when(~above, F.col("_rn"))).over(wc), F.lit(0)))
              .withColumn("_dn", F.col("_rn") - F.coalesce(F.max(F.when(~below, F.col("_rn"))).over(wc), F.lit(0))))
    p = F.col("persistence")
    return (out.withColumn("advice", F.when(F.col("_up") >= p, "long").when(F.col("_dn") >= p, "short").otherwise("hold"))
               .drop("_rn", "_up", "_dn"))
