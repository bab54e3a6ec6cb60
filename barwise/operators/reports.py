"""Per-backtest reports: span, prices, balances, profit, market return, risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import no_neg_zero, safe_div, seconds_between
from barwise.operators.blocks import order_key

DAYS_PER_YEAR = 365.2425
DEFAULT_RISK_FREE = 2.0


def profit_figures(df: DataFrame) -> DataFrame:
    """Derived report fields from balance, startBalance, timespan and prices."""
    years = F.col("timespan") / F.lit(86400.0) / F.lit(DAYS_PER_YEAR)
    return (df
            .withColumn("profit", F.col("balance") - F.col("startBalance"))
            .withColumn("relativeProfit", safe_div(F.lit(100.0) * F.col("profit"), "startBalance"))
            .withColumn("yearlyProfit", safe_div("profit", years))
            .withColumn("relativeYearlyProfit", safe_div(F.lit(100.0) * F.col("yearlyProfit"), "startBalance"))
            .withColumn("market", F.lit(100.0) * (safe_div("endPrice", "startPrice") - F.lit(1.0)))
            .withColumn("alpha", F.col("profit") - F.col("market"))
            .withColumn("relativeAlpha", F.col("relativeProfit") - F.col("market")))


def performance_report(curve: DataFrame, keys: list[str], order: list[str], candle_size: str = "candle_size") -> DataFrame:
    """Report per series from its equity rows.

    ``curve`` carries ts, close, action, currentBalance, startBalance and the
    candle size. The span runs from the first ts to the last ts plus one candle.
    """
    key = order_key(order)
    agg = (curve.groupBy(*keys)
           .agg(F.min("ts").alias("startTime"),
                F.max("ts").alias("last_ts"),
                F.min_by("close", key).alias("startPrice"),
                F.max_by("close", key).alias("endPrice"),
                F.first("startBalance", ignorenulls=True).alias("startBalance"),
                F.max_by("currentBalance", key).alias("balance"),
                F.count("action").alias("trades"),
                F.first(candle_size, ignorenulls=True).alias("candle_size")))
    agg = (agg.withColumn("endTime", F.col("last_ts") + F.make_dt_interval(
                F.lit(0), F.lit(0), F.col("candle_size").cast("int"), F.lit(0)))
              .withColumn("timespan", seconds_between("startTime", "endTime")))
    return profit_figures(agg).drop("last_ts")


def roundtrip_profit(entry: str = "entryBalance", exit_: str = "exitBalance") -> Column:
    """Percent profit of a round trip, NULL when the entry balance is 0."""
    return F.lit(100.0) * (safe_div(exit_, entry) - F.lit(1.0))


def risk_metrics(roundtrips: DataFrame, report: DataFrame, keys: list[str]) -> DataFrame:
    """Exposure, Sharpe ratio and downside deviation from round trips.

    ``report`` carries keys, timespan, relativeYearlyProfit and risk_free.
    sharpe = (relativeYearlyProfit - risk_free) / sample stddev of round-trip
    profit, NULL with fewer than two round trips or no spread; downside is
    minus the root mean square of the losses. Every report row gets a row.
    """
    rt = (roundtrips.withColumn("p", roundtrip_profit())
          .groupBy(*keys)
          .agg(F.count(F.lit(1)).alias("roundtrips"),
               F.sum(seconds_between("entryAt", "exitAt")).alias("in_trades"),
               F.stddev_samp("p").alias("sd"),
               F.avg(F.when(F.col("p") < 0, F.col("p") * F.col("p")).when(F.col("p") >= 0, 0.0)).alias("msq")))
    j = report.join(rt, keys, "left")
    n = F.coalesce(F.col("roundtrips"), F.lit(0))
    rf = F.coalesce(F.col("risk_free"), F.lit(DEFAULT_RISK_FREE))
    sharpe = F.when((n >= 2) & (F.col("sd") != 0), safe_div(F.col("relativeYearlyProfit") - rf, "sd"))
    return (j.withColumn("roundtrips", n.cast("long"))
             .withColumn("exposure", F.when(n > 0, safe_div(F.col("in_trades").cast("double"), "timespan")))
             .withColumn("sharpe", sharpe)
             .withColumn("downside", F.when(n > 0, no_neg_zero(-F.sqrt("msq"))))
             .drop("in_trades", "sd", "msq"))
