"""Jobs over imported backtest results.

A result document is parsed once and written as a nested Parquet table
(the lineage cut); every other table is a pruned read of it, hash-partitioned
on result_id. The (result_id, ts) joins shuffle its rows again, as Spark by
default merges only tables that are partitioned on all join columns.
"""

from __future__ import annotations

from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import safe_div, seconds_between
from barwise.operators import equity, joins, monthly, reports
from barwise.session import fresh_path, path_exists
from barwise.sources import results as R
from barwise.sources.tables import MARKET, read_table

KEY = ["result_id"]
ORDER = ["ts", "trade_pos"]
JOINT_COLUMNS = ["result_id", "ts", "trade_pos", "close", "action", "amount", "balance", "entryBalance",
                 "exitBalance", "lastAction", "lastAmount", "lastBalance", "profit", "currentBalance",
                 "marketP", "stratP", "marketMax", "stratMax", "marketDrawdown", "stratDrawdown", "date"]


def write_documents(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Parse result documents once and write valid and quarantined rows.

    One pass writes ``<out>/documents`` partitioned by status: ``valid`` rows
    keep the parsed document, ``quarantined`` rows keep the raw body and a
    reason. Returns the valid documents read back.
    """
    valid = F.col("reason").isNull()
    (R.parse_documents(raw)
     .withColumns({"status": F.when(valid, "valid").otherwise("quarantined"),
                   "doc": F.when(valid, F.col("doc")), "body": F.when(~valid, F.col("body"))})
     .write.mode("overwrite").partitionBy("status").parquet(f"{out}/documents"))
    written = spark.read.parquet(f"{out}/documents")
    return written.where("status = 'valid'").drop("body", "reason", "status")


class ImportedResults:
    """The tables of one import: documents, candles, updates, trades, round
    trips, reports and the joint frame, all keyed by result_id."""

    def __init__(self, spark: SparkSession, folder: str, out: str | None = None):
        self.spark = spark
        self.folder = folder
        self.out = out or fresh_path(spark, "results")
        raw = read_table(spark, folder, "backtest_results")
        self.docs = write_documents(spark, raw, self.out).repartition(*KEY)

    @cached_property
    def candles(self) -> DataFrame:
        return R.result_candles(self.docs)

    @cached_property
    def updates(self) -> DataFrame:
        return R.result_updates(self.docs)

    @cached_property
    def trades(self) -> DataFrame:
        return R.result_trades(self.docs)

    @cached_property
    def roundtrips(self) -> DataFrame:
        return R.result_roundtrips(self.docs)

    @cached_property
    def reports(self) -> DataFrame:
        return R.result_reports(self.docs)

    def baselines(self) -> DataFrame:
        """result_id, startPrice (close of the earliest candle), startBalance, candle_size."""
        return self.reports.select(*KEY, "startPrice", "startBalance", "candle_size")

    def framed(self) -> DataFrame:
        """join_trades rows with round-trip balances and baselines, before any window."""
        frame = joins.join_trades(self.candles, self.trades, KEY)
        frame = joins.join_roundtrip_balances(frame, self.roundtrips, KEY)
        return frame.join(self.baselines(), KEY, "left")

    def joint(self, short_ratio: float = 0.0) -> DataFrame:
        curve = equity.equity_curve(self.framed(), KEY, ORDER, short_ratio)
        return curve.withColumn("date", F.col("ts"))

    def monthly(self) -> DataFrame:
        ends = monthly.monthly_endpoints(self.joint(), KEY, ORDER, ["currentBalance", "close"])
        out = monthly.monthly_profit(ends)
        return out.select(*KEY, "month", "fcurrentBalance", "fclose", "lcurrentBalance", "lclose",
                          "marketProfit", "stratProfit")

    def performance(self) -> DataFrame:
        rep = reports.performance_report(self.joint(), KEY, ORDER)
        return rep.select(*KEY, "startTime", "endTime", "timespan", "startPrice", "endPrice", "startBalance",
                          "balance", "profit", "relativeProfit", "yearlyProfit", "relativeYearlyProfit", "market",
                          "alpha", "relativeAlpha", "trades")

    def write_tables(self) -> dict[str, str]:
        """Write the five result tables next to the documents; returns their paths."""
        tables = {"candles": self.candles, "updates": self.updates, "trades": self.trades,
                  "roundtrips": self.roundtrips, "reports": self.reports}
        paths = {}
        for name, df in tables.items():
            paths[name] = f"{self.out}/{name}"
            df.write.mode("overwrite").parquet(paths[name])
        return paths


def import_backtest_results(spark: SparkSession, folder: str) -> DataFrame:
    """Import result documents: quarantine invalid ones, write candles,
    updates, trades, round trips and reports, and return the report rows."""
    imp = ImportedResults(spark, folder)
    paths = imp.write_tables()
    return spark.read.parquet(paths["reports"])


def flatten_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator values of every strategy update, one row per update and name."""
    imp = ImportedResults(spark, folder)
    return joins.flatten_indicators(imp.updates, KEY).select(*KEY, "ts", "name", "value")


INDICATOR_COLUMNS = ["macd", "signal", "hist", "ema_short"]


def joint_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """The joint frame of each imported backtest with its usual indicators as columns."""
    imp = ImportedResults(spark, folder)
    frame = joins.indicator_columns(imp.joint(), imp.updates, KEY, INDICATOR_COLUMNS)
    found = [f"{joins.INDICATOR_PREFIX}{name}" for name in [*INDICATOR_COLUMNS, "other"]]
    return frame.select(*JOINT_COLUMNS[:4], *found, *JOINT_COLUMNS[4:-1])


def join_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Each imported candle with the indicator map of the update at its ts."""
    imp = ImportedResults(spark, folder)
    return joins.join_indicators(imp.candles, imp.updates, KEY)


def join_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Imported candles with the trades stamped at their ts."""
    imp = ImportedResults(spark, folder)
    return joins.join_trades(imp.candles, imp.trades, KEY)


def join_roundtrip_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Entry and exit balances of round trips on their candles."""
    imp = ImportedResults(spark, folder)
    frame = imp.candles.select(*KEY, "ts")
    return joins.join_roundtrip_balances(frame, imp.roundtrips, KEY).select(*KEY, "ts", "entryBalance",
                                                                            "exitBalance")


def attach_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Every imported candle with its result's start balance and start price."""
    imp = ImportedResults(spark, folder)
    return (imp.candles.select(*KEY, "ts", "close").join(imp.baselines(), KEY, "left")
            .select(*KEY, "ts", "close", "startBalance", "startPrice"))


def joint_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The wide per-candle frame of every imported backtest."""
    return ImportedResults(spark, folder).joint().select(*JOINT_COLUMNS)


def _curve_part(spark: SparkSession, folder: str, cols: list[str], short_ratio: float = 0.0) -> DataFrame:
    """Equity columns per candle and trade; round trips play no part and would repeat rows."""
    imp = ImportedResults(spark, folder)
    frame = joins.join_trades(imp.candles, imp.trades, KEY).join(imp.baselines(), KEY, "left")
    return equity.equity_curve(frame, KEY, ORDER, short_ratio).select(*KEY, "ts", "trade_pos", *cols)


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Last trade action, amount and balance carried over the candles."""
    imp = ImportedResults(spark, folder)
    frame = joins.join_trades(imp.candles, imp.trades, KEY)
    return equity.forward_fill(frame, KEY, ORDER).select(*KEY, "ts", "trade_pos", "lastAction", "lastAmount",
                                                         "lastBalance")


def price_step(spark: SparkSession, folder: str) -> DataFrame:
    """First difference of close over the start price per imported row."""
    imp = ImportedResults(spark, folder)
    frame = joins.join_trades(imp.candles, imp.trades, KEY).join(imp.baselines(), KEY, "left")
    return equity.price_step(frame, KEY, ORDER).select(*KEY, "ts", "trade_pos", "step")


POSITION_SHORT_RATIO = 0.5


def position_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Per-row strategy profit with half of the budget kept in a short order."""
    return _curve_part(spark, folder, ["profit"], POSITION_SHORT_RATIO)


def mark_to_market(spark: SparkSession, folder: str) -> DataFrame:
    """Marked strategy balance per imported row."""
    return _curve_part(spark, folder, ["currentBalance"])


def relative_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Price and balance relative to their starting values."""
    return _curve_part(spark, folder, ["marketP", "stratP"])


def running_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Running maxima of relative price and relative balance."""
    return _curve_part(spark, folder, ["marketMax", "stratMax"])


def drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Market and strategy drawdown below their running peaks."""
    return _curve_part(spark, folder, ["marketDrawdown", "stratDrawdown"])


def monthly_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """First and last marked balance and close of each month per result."""
    return ImportedResults(spark, folder).monthly().drop("marketProfit", "stratProfit")


def monthly_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Market and strategy return within each month per result."""
    return ImportedResults(spark, folder).monthly()


def performance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each imported backtest's report recomputed from its joint frame."""
    return ImportedResults(spark, folder).performance()


def risk_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure, Sharpe ratio and downside deviation per imported backtest."""
    imp = ImportedResults(spark, folder)
    runs = read_table(spark, folder, "runs").select("run_id", "risk_free")
    base = (imp.performance().select(*KEY, "timespan", "relativeYearlyProfit")
            .join(imp.reports.select(*KEY, "run_id"), KEY, "left")
            .join(runs, "run_id", "left"))
    out = reports.risk_metrics(imp.roundtrips, base, KEY)
    return out.select(*KEY, "roundtrips", "exposure", "sharpe", "downside")


def trade_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Buy and sell points with their close and relative strategy value."""
    j = ImportedResults(spark, folder).joint()
    return j.where(F.col("action").isin("buy", "sell")).select(*KEY, "ts", "trade_pos", "action", "close", "stratP")


CHART_PANELS = [("price", "close"), ("relative", "marketP"), ("relative", "stratP"),
                ("drawdown", "marketDrawdown"), ("drawdown", "stratDrawdown")]
MONTHLY_PANEL = [("monthly", "marketProfit"), ("monthly", "stratProfit")]


def _long_rows(df: DataFrame, panels: list[tuple[str, str]]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(p).alias("panel"), F.lit(s).alias("series"), F.col(s).cast("double").alias("value"))
                      for p, s in panels])
    return df.select(*KEY, "ts", F.inline(pairs)).where(F.col("value").isNotNull())


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """The data behind the four chart panels as (result, panel, series, ts, value) rows."""
    imp = ImportedResults(spark, folder)
    cols = [s for _, s in CHART_PANELS]
    last = (imp.joint().groupBy(*KEY, "ts")
            .agg(F.max_by(F.struct(*cols), F.coalesce("trade_pos", F.lit(-1))).alias("r"))
            .select(*KEY, "ts", "r.*"))
    months = imp.monthly().withColumn("ts", F.to_timestamp(F.col("month")))
    return (_long_rows(last, CHART_PANELS).unionByName(_long_rows(months, MONTHLY_PANEL))
            .select(*KEY, "panel", "series", "ts", "value"))


def max_drawdown_per_result(spark: SparkSession, folder: str) -> DataFrame:
    """Deepest market and strategy drawdown and when the strategy's trough was."""
    imp = ImportedResults(spark, folder)
    sd = F.col("stratDrawdown")
    agg = (imp.joint().groupBy(*KEY)
           .agg(F.min("marketDrawdown").alias("market_drawdown"), F.min(sd).alias("strat_drawdown"),
                F.min_by("ts", F.when(sd.isNotNull(), F.struct(sd, F.col("ts")))).alias("strat_trough_ts")))
    return imp.reports.select(*KEY).join(agg, KEY, "left")


def run_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Best three imported backtests per market and candle size by relative profit."""
    from pyspark.sql import Window
    imp = ImportedResults(spark, folder)
    runs = read_table(spark, folder, "runs").select("run_id", "strategy", "params")
    rep = imp.reports.where(F.col("relativeProfit").isNotNull()).join(runs, "run_id", "left")
    w = Window.partitionBy(*MARKET, "candle_size").orderBy(F.desc("relativeProfit"), F.asc("result_id"))
    return (rep.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 3)
            .select(*MARKET, "candle_size", F.col("rank").cast("int").alias("rank"), "result_id", "run_id",
                    "strategy", "params", "relativeProfit"))


def roundtrip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, winners, win rate, mean, best and worst profit and time in trades."""
    imp = ImportedResults(spark, folder)
    rt = imp.roundtrips.withColumn("p", reports.roundtrip_profit())
    agg = (rt.groupBy(*KEY)
           .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("p") > 0, 1)).alias("wins"),
                F.avg("p").alias("avg_profit"), F.max("p").alias("best"), F.min("p").alias("worst"),
                F.sum(seconds_between("entryAt", "exitAt")).alias("time_in_trades")))
    out = imp.reports.select(*KEY).join(agg, KEY, "left").fillna(0, subset=["n", "wins", "time_in_trades"])
    return out.select(*KEY, F.col("n").cast("long").alias("n"), F.col("wins").cast("long").alias("wins"),
                      safe_div(F.col("wins").cast("double"), "n").alias("win_rate"), "avg_profit", "best", "worst",
                      F.col("time_in_trades").cast("long").alias("time_in_trades"))


def _agrees(a, b):
    return F.abs(a - b) <= F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs(b))


def report_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each imported report's figures agree with each other."""
    rep = ImportedResults(spark, folder).reports
    years = F.col("timespan") / F.lit(86400.0) / F.lit(reports.DAYS_PER_YEAR)
    return rep.select(
        *KEY,
        _agrees(F.col("profit"), F.col("balance") - F.col("startBalance")).alias("profit_ok"),
        _agrees(F.col("relativeProfit"), safe_div(F.lit(100.0) * F.col("profit"), "startBalance")).alias("relative_ok"),
        _agrees(F.col("yearlyProfit"), safe_div("profit", years)).alias("yearly_ok"),
        _agrees(F.col("alpha"), F.col("profit") - F.col("market")).alias("alpha_ok"))


EXPORT_TABLES = ("report", "joint", "monthly")
EXPORT_REPORT_COLUMNS = ["result_id", "run_id", *MARKET, "candle_size", "startTime", "endTime", "timespan",
                         "balance", "profit", "relativeProfit", "startPrice", "startBalance", "trades"]


def replace_results(new: DataFrame, results: DataFrame, path: str) -> None:
    """Put the rows of ``results`` (result_id, exchange, asset) into the table at ``path``, partitioned by market.

    All earlier rows of these results go, in whatever market and also those without a
    successor; other results stay. The new partitions are staged before they replace the old
    ones, since they are partly read from them. A partition that loses all its rows is
    overwritten with an empty one, as Spark leaves partitions without new rows alone.
    """
    spark, market = new.sparkSession, ["exchange", "asset"]
    staged = fresh_path(spark, "export-staged")
    if path_exists(spark, path):
        old = spark.read.schema(new.schema).parquet(path).select(*new.columns, "_metadata.file_path")
        left = old.join(results.select(*KEY), KEY, "left_semi").select(*market, "file_path").distinct()
        touched = results.select(*market).union(left.select(*market)).distinct()
        kept = old.join(touched, market, "left_semi").join(results.select(*KEY), KEY, "left_anti").drop("file_path")
        new.unionByName(kept).write.parquet(staged)
        filled = spark.read.schema(new.schema).parquet(staged).select(*market).distinct()
        folders = {unquote(r.file_path).rpartition("/")[0] for r in left.join(filled, market, "left_anti").collect()}
    else:
        new.write.parquet(staged)
        folders = set()
    written = spark.read.schema(new.schema).parquet(staged)
    (written.repartition(*market).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*market).parquet(path))
    for folder in folders:
        written.drop(*market).limit(0).write.mode("overwrite").parquet(folder)


def export_tables(imp: ImportedResults, out: str, include: tuple[str, ...] = EXPORT_TABLES) -> dict[str, str]:
    """Write the chosen result tables to ``<out>/<table>``, replacing earlier rows of the same results."""
    results = imp.reports.select(*KEY, "exchange", "asset")
    tables = {"report": lambda: imp.reports,
              "joint": lambda: imp.joint().select(*JOINT_COLUMNS).join(results, KEY),
              "monthly": lambda: imp.monthly().join(results, KEY)}
    paths = {name: f"{out}/{name}" for name in include}
    for name, path in paths.items():
        replace_results(tables[name](), results, path)
    return paths


def read_export(spark: SparkSession, path: str, schema, columns: list[str]) -> DataFrame:
    """Read an exported table back with the schema it was written with."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def export_results(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export report, joint and monthly tables to ``out`` and return the report read back."""
    imp = ImportedResults(spark, folder)
    paths = export_tables(imp, out or fresh_path(spark, "export"))
    return read_export(spark, paths["report"], imp.reports.schema, EXPORT_REPORT_COLUMNS)
