"""Per-candle equity arithmetic: carried trade state, profit steps, marked
balance, relative performance, running peaks and drawdowns.

All windows share one partitioning (the series keys) and one ordering, so the
whole curve costs a single shuffle and a single sort; the later windows reuse
the order of the first. A series too long for one task can name a ``block``
column, see ``operators.blocks``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import no_neg_zero, safe_div
from barwise.operators.blocks import scan


def forward_fill(df: DataFrame, keys: list[str], order: list[str], block: str | None = None) -> DataFrame:
    """lastAction, lastAmount and lastBalance: latest non-null value so far, each on its own."""
    return scan(df, keys, order, {"lastAction": ("last", "action"), "lastAmount": ("last", "amount"),
                                  "lastBalance": ("last", "balance")}, block)


def price_step(df: DataFrame, keys: list[str], order: list[str], block: str | None = None) -> DataFrame:
    """step: first difference of close / startPrice (not a percentage change)."""
    stepped = scan(df.withColumn("_rel", safe_div("close", "startPrice")), keys, order, {"step": ("previous", "_rel")}, block)
    return stepped.withColumn("step", F.col("_rel") - F.col("step")).drop("_rel")


def position_profit(df: DataFrame, short_ratio: float = 0.0) -> DataFrame:
    """profit: the step times the share held long, or minus the share held short.

    After a buy the step counts with weight (1 - short_ratio), after a sell with
    weight -short_ratio, and before any trade profit is 0. short_ratio changes
    profit only, never the balance.
    """
    r = float(short_ratio)
    last = F.col("lastAction")
    profit = (F.when(last == "buy", F.col("step") * (1.0 - r))
              .when(last == "sell", -F.col("step") * r)
              .otherwise(F.lit(0.0)))
    return df.withColumn("profit", no_neg_zero(profit))


def mark_to_market(df: DataFrame) -> DataFrame:
    """currentBalance: the cash after a sell, else the held amount at the close.

    Before the first trade, or when the carried amount is missing, the
    balance is the start balance.
    """
    marked = F.when(F.col("lastAction") == "sell", F.col("lastBalance")).otherwise(
        F.col("lastAmount") * F.col("close"))
    return df.withColumn("currentBalance", F.coalesce(marked, F.col("startBalance")))


def relative_performance(df: DataFrame) -> DataFrame:
    """marketP = close / startPrice and stratP = currentBalance / startBalance."""
    return (df.withColumn("marketP", safe_div("close", "startPrice"))
              .withColumn("stratP", safe_div("currentBalance", "startBalance")))


def running_peak(df: DataFrame, keys: list[str], order: list[str], block: str | None = None) -> DataFrame:
    """marketMax and stratMax: running maxima, skipping nulls."""
    return scan(df, keys, order, {"marketMax": ("max", "marketP"), "stratMax": ("max", "stratP")}, block)


def drawdown(df: DataFrame) -> DataFrame:
    """Fraction below the running peak, at most 0 and exactly 0 at a peak."""
    def below(value: str, peak: str) -> Column:
        return no_neg_zero(safe_div(value, peak) - F.lit(1.0))
    return (df.withColumn("marketDrawdown", below("marketP", "marketMax"))
              .withColumn("stratDrawdown", below("stratP", "stratMax")))


def equity_curve(df: DataFrame, keys: list[str], order: list[str], short_ratio: float = 0.0,
                 block: str | None = None) -> DataFrame:
    """All equity columns for rows carrying close, action, amount, balance,
    startPrice and startBalance."""
    out = forward_fill(df, keys, order, block)
    out = price_step(out, keys, order, block)
    out = position_profit(out, short_ratio)
    out = mark_to_market(out)
    out = relative_performance(out)
    out = running_peak(out, keys, order, block)
    return drawdown(out)


def market_drawdown(candles: DataFrame, keys: list[str], block: str | None = None) -> DataFrame:
    """Relative price, running peak and drawdown of a close series per key."""
    out = scan(candles, keys, ["ts"], {"_start": ("first", "close")}, block)
    out = out.withColumn("marketP", safe_div("close", "_start")).drop("_start")
    out = scan(out, keys, ["ts"], {"marketMax": ("max", "marketP")}, block)
    return out.withColumn("marketDrawdown", no_neg_zero(safe_div("marketP", "marketMax") - F.lit(1.0)))
