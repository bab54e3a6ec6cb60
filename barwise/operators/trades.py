"""From advice to trades, a costed ledger and round trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import safe_div, seconds_between

# Paper-trading defaults: fees and slippage in percent, opening holdings.
DEFAULT_FEE = 0.25
DEFAULT_SLIPPAGE = 0.05
DEFAULT_ASSET0 = 1.0
DEFAULT_CURRENCY0 = 100.0


def advice_to_trades(advised: DataFrame, keys: list[str], next_ts: str = "next_ts") -> DataFrame:
    """Alternating buy and sell signals from advice.

    ``advised`` has keys, ts, advice, an optional price, and the ts of the
    series' next row. Null and hold are ignored, and a long or short equal to
    the previous long or short is a repeat. long buys and short sells; the
    trade is stamped with the next row's ts, so advice on the last row does
    not trade.
    """
    w = Window.partitionBy(*keys).orderBy("ts")
    moves = advised.where(F.col("advice").isin("long", "short"))
    fresh = moves.withColumn("_prev", F.lag("advice").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("advice")))
    return (fresh.where(F.col(next_ts).isNotNull())
            .withColumn("action", F.when(F.col("advice") == "long", "buy").otherwise("sell"))
            .withColumn("advice_ts", F.col("ts"))
            .withColumn("ts", F.col(next_ts))
            .drop("_prev"))


def cost_factor(runs: DataFrame) -> Column:
    """k = 1 - (fee + slippage) / 100, the share of a trade's value left after costs."""
    fee, slippage = cost_percents()
    return F.lit(1.0) - (fee + slippage) / F.lit(100.0)


def cost_percents() -> tuple[Column, Column]:
    """Fee of the chosen side and slippage, in percent of the value traded."""
    fee = F.coalesce(F.when(F.col("fee_using") == "taker", F.col("fee_taker")).otherwise(F.col("fee_maker")),
                     F.lit(DEFAULT_FEE))
    return fee, F.coalesce(F.col("slippage"), F.lit(DEFAULT_SLIPPAGE))


def trade_costs(ledger: DataFrame, settings: DataFrame, key: str = "run_id") -> DataFrame:
    """Trades, fees and slippage paid per run of ``settings``; zeros for a run without trades.

    Both are charged on the value traded before costs: what a sell brings in, and what a
    buy spends, which is the proceeds of the sell before it or the opening currency.
    """
    w = Window.partitionBy(key).orderBy("ts")
    fee, slippage = cost_percents()
    s = settings.select(key, fee.alias("fee"), slippage.alias("slip"),
                        F.coalesce("currency0", F.lit(DEFAULT_CURRENCY0)).alias("currency0"))
    value = F.when(F.col("action") == "sell", F.col("amount") * F.col("price")).otherwise(
        F.coalesce("spent", "currency0"))
    paid = (ledger.withColumn("spent", F.lag("balance").over(w)).join(s, key).withColumn("value", value)
            .groupBy(key).agg(F.count("*").alias("trades"), F.sum(F.col("value") * F.col("fee") / 100).alias("fees"),
                              F.sum(F.col("value") * F.col("slip") / 100).alias("slippage")))
    return s.select(key).join(paid, key, "left").na.fill(0)


def trade_ledger(trades: DataFrame, settings: DataFrame, key: str = "run_id") -> DataFrame:
    """Amount and balance of each trade, all in and all out, after costs.

    The holding H after the first trade is asset0 + currency0 * k / price
    (buy) or currency0 + asset0 * price * k (sell); each later buy multiplies
    it by k / price and each later sell by price * k, a running product.
    """
    w = Window.partitionBy(key).orderBy("ts")
    wc = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = settings.select(key, cost_factor(settings).alias("k"),
                        F.coalesce("asset0", F.lit(DEFAULT_ASSET0)).alias("asset0"),
                        F.coalesce("currency0", F.lit(DEFAULT_CURRENCY0)).alias("currency0"))
    t = trades.join(s, key)
    buy = F.col("action") == "buy"
    first = F.row_number().over(w) == 1
    start = F.when(buy, F.col("asset0") + F.col("currency0") * F.col("k") / F.col("price")).otherwise(
        F.col("currency0") + F.col("asset0") * F.col("price") * F.col("k"))
    step = F.when(buy, F.col("k") / F.col("price")).otherwise(F.col("price") * F.col("k"))
    t = t.withColumn("_f", F.when(first, start).otherwise(step))
    t = t.withColumn("_h", F.product("_f").over(wc))
    t = t.withColumn("_prev", F.lag("_h").over(w))
    amount = F.when(buy, F.col("_h")).otherwise(F.when(first, F.col("asset0")).otherwise(F.col("_prev")))
    balance = F.when(buy, F.col("_h") * F.col("price")).otherwise(F.col("_h"))
    return (t.withColumn("amount", amount).withColumn("balance", balance)
             .drop("_f", "_h", "_prev", "k", "asset0", "currency0"))


def pair_roundtrips(ledger: DataFrame, key: str = "run_id") -> DataFrame:
    """Each buy with the trade right after it (a sell) as a closed round trip."""
    w = Window.partitionBy(key).orderBy("ts")
    nxt = F.lead(F.struct("ts", "action", "balance")).over(w)
    paired = ledger.withColumn("_n", nxt).where((F.col("action") == "buy") & (F.col("_n.action") == "sell"))
    return paired.select(key, F.col("ts").alias("entryAt"), F.col("_n.ts").alias("exitAt"),
                         F.col("balance").alias("entryBalance"), F.col("_n.balance").alias("exitBalance"),
                         seconds_between(F.col("ts"), F.col("_n.ts")).alias("duration"),
                         (F.lit(100.0) * (safe_div(F.col("_n.balance"), F.col("balance")) - F.lit(1.0))).alias("profit"))
