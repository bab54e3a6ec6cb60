"""Jobs over backtest requests: date resolution, candle pulls, advice,
trades, ledgers, round trips, equity curves and reports, for every run at once.

Every per-run step is keyed by run_id, so the pipeline hash-partitions the
pulled candles on run_id once and the later windows, the MACD pass and the
joins on (run_id, ts) reuse that partitioning. A run's series is bounded by
its date range and candle size, never by the size of the data set.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions.columns import no_neg_zero
from barwise.functions.json import json_object
from barwise.operators import equity, indicators, levels, monthly, ranges, reports, resample, strategies, trades
from barwise.plans.store import clean_table
from barwise.session import fresh_path, shared_dir
from barwise.sources.tables import MARKET, read_table

KEY = ["run_id"]
MACD_NAME = "MACD"
CHECKSUM_KIND = "checksum"


def usable_checksums(registry: DataFrame) -> DataFrame:
    """Checksum strategies with a window: strategy, window_size, protocol_version."""
    return (registry.where((F.col("kind") == CHECKSUM_KIND) & (F.col("window_size") >= 1))
            .select(F.col("name").alias("strategy"), "window_size", "protocol_version"))


def window_sizes(registry: DataFrame) -> list[int]:
    """The distinct window sizes, each of which needs a window frame of its own."""
    return sorted(r.window_size for r in registry.select("window_size").distinct().collect())


class Backtests:
    """All stages of the backtest pipeline for the runs table of one folder.

    Candles and catalog come from ``store``, if one is named, and from the folder's raw files otherwise.
    """

    def __init__(self, spark: SparkSession, folder: str, store: str | None = None):
        self.spark = spark
        self.folder = folder
        self.runs = read_table(spark, folder, "runs")
        self.strategies = read_table(spark, folder, "strategies")
        self.ranges = ranges.catalog_ranges(clean_table(spark, store, "datasets") if store else
                                            read_table(spark, folder, "datasets"))
        self.candles = clean_table(spark, store or folder, "candles")

    @cached_property
    def normalized(self) -> DataFrame:
        return ranges.normalize_bounds(self.runs)

    @cached_property
    def resolved(self) -> DataFrame:
        return ranges.resolve_bounds(self.normalized, self.ranges)

    @staticmethod
    def _cut(df: DataFrame) -> DataFrame:
        """Materialise a stage that several later stages read, in the shared
        checkpoint folder, so it is computed once and its lineage is cut.
        The checkpoint keeps the stage's partitioning."""
        shared_dir(df.sparkSession)
        return df.checkpoint(eager=True)

    @cached_property
    def pulled(self) -> DataFrame:
        """run_id, ts, open, high, low, close, volume, trades; partitioned by run."""
        return self._cut(levels.candles_in_ranges(levels.candle_levels(self.candles), self.resolved, "run_id").repartition(*KEY))

    @cached_property
    def settings(self) -> DataFrame:
        return self.runs.select("run_id", "candle_size", "strategy", "params", "history", "fee_maker", "fee_taker",
                                "fee_using", "slippage", "asset0", "currency0", "risk_free")

    @cached_property
    def checksum_runs(self) -> DataFrame:
        return (self.runs.select("run_id", "strategy")
                .join(usable_checksums(self.strategies).select("strategy", "window_size"), "strategy"))

    def unknown_strategy_runs(self) -> DataFrame:
        names = self.strategies.select(F.col("name").alias("strategy"))
        return self.runs.join(names, "strategy", "left_anti").select("run_id", "strategy")

    def checksum_advice(self) -> DataFrame:
        sizes = window_sizes(self.checksum_runs)
        df = self.pulled.join(self.checksum_runs, KEY)
        return strategies.checksum_advice_by_size(df, KEY, "window_size", sizes)

    @cached_property
    def macd_rows(self) -> DataFrame:
        spans = self.settings.where(F.col("strategy") == MACD_NAME).select("run_id", *indicators.macd_params())
        return indicators.macd(self.pulled.join(spans, KEY))

    def signals(self) -> DataFrame:
        th = self.settings.where(F.col("strategy") == MACD_NAME).select("run_id", *indicators.threshold_params())
        return indicators.threshold_signal(self.macd_rows.join(th, KEY))

    @cached_property
    def advice(self) -> DataFrame:
        """run_id, ts, advice of every advised run (checksum and MACD)."""
        return (self.checksum_advice().select("run_id", "ts", "advice")
                .unionByName(self.signals().select("run_id", "ts", "advice")))

    @cached_property
    def trimmed(self) -> DataFrame:
        """Candles after each run's warm-up, numbered, with the next candle's ts."""
        w = Window.partitionBy(*KEY).orderBy("ts")
        df = (self.pulled.withColumn("next_ts", F.lead("ts").over(w))
              .join(self.settings.select("run_id", "history"), KEY))
        return indicators.trim_warmup(df, F.col("history")).drop("history")

    @cached_property
    def trades(self) -> DataFrame:
        advised = self.trimmed.select("run_id", "ts", "close", "next_ts").join(self.advice, ["run_id", "ts"])
        out = trades.advice_to_trades(advised, KEY)
        return out.select("run_id", "ts", "advice_ts", "action", F.col("close").alias("price"))

    @cached_property
    def ledger(self) -> DataFrame:
        out = trades.trade_ledger(self.trades, self.settings)
        return self._cut(out.select("run_id", "ts", "action", "price", "amount", "balance"))

    @cached_property
    def roundtrips(self) -> DataFrame:
        return trades.pair_roundtrips(self.ledger)

    @cached_property
    def curve(self) -> DataFrame:
        w = Window.partitionBy(*KEY).orderBy("ts")
        first_close = F.first("close").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        s = self.settings.select("run_id", "candle_size",
                                 F.coalesce("currency0", F.lit(trades.DEFAULT_CURRENCY0)).alias("c0"),
                                 F.coalesce("asset0", F.lit(trades.DEFAULT_ASSET0)).alias("a0"))
        entry = self.roundtrips.select("run_id", F.col("entryAt").alias("ts"), "entryBalance")
        exit_ = self.roundtrips.select("run_id", F.col("exitAt").alias("ts"), "exitBalance")
        frame = (self.trimmed.select("run_id", "ts", "close")
                 .join(self.ledger.select("run_id", "ts", "action", "amount", "balance"), ["run_id", "ts"], "left")
                 .join(entry, ["run_id", "ts"], "left")
                 .join(exit_, ["run_id", "ts"], "left")
                 .join(s, KEY)
                 .withColumn("startPrice", first_close))
        frame = frame.withColumn("startBalance", F.col("c0") + F.col("a0") * F.col("startPrice"))
        return equity.equity_curve(frame, KEY, ["ts"], 0.0)

    def report(self, curve: DataFrame | None = None, roundtrips: DataFrame | None = None) -> DataFrame:
        curve = self.curve if curve is None else curve
        roundtrips = self.roundtrips if roundtrips is None else roundtrips
        rep = reports.performance_report(curve, KEY, ["ts"])
        rep = rep.join(self.settings.select("run_id", "risk_free"), KEY)
        out = reports.risk_metrics(roundtrips, rep, KEY)
        return out.select("run_id", "startTime", "endTime", "timespan", "startPrice", "endPrice", "startBalance",
                          "balance", "profit", "relativeProfit", "yearlyProfit", "relativeYearlyProfit", "market",
                          "alpha", "relativeAlpha", "trades", "roundtrips", "exposure", "sharpe", "downside")

    def monthly(self, curve: DataFrame | None = None) -> DataFrame:
        curve = self.curve if curve is None else curve
        ends = monthly.monthly_endpoints(curve, KEY, ["ts"], ["currentBalance", "close"])
        return monthly.monthly_profit(ends).select("run_id", "month", "fcurrentBalance", "fclose", "lcurrentBalance",
                                                   "lclose", "marketProfit", "stratProfit")


def normalize_daterange(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's typed bounds as UTC timestamps and ISO text, with a flag for unreadable ones."""
    bt = Backtests(spark, folder)
    return bt.normalized.select("run_id", "date_start", "date_end", "date_start_iso", "date_end_iso", "bad_bounds")


def resolve_daterange(spark: SparkSession, folder: str) -> DataFrame:
    """Each resolvable run with both bounds, missing ones filled from the catalog."""
    bt = Backtests(spark, folder)
    return bt.resolved.select("run_id", *MARKET, "date_start", "date_end", "start_imputed", "end_imputed")


def unmatched_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that lack a bound and whose market the catalog does not know."""
    bt = Backtests(spark, folder)
    return ranges.unmatched_runs(bt.runs, bt.ranges)


def load_catalog_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Write the range table (one row per dataset and listed range) and return it."""
    path = fresh_path(spark, "ranges")
    ranges.catalog_ranges(read_table(spark, folder, "datasets")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


COST_LIMIT = 100.0


def validation_flags(bt: Backtests) -> DataFrame:
    """One row per run with the six validation flags and ``valid``."""
    n = bt.normalized
    names = bt.strategies.select(F.col("name").alias("strategy"), F.lit(True).alias("_known"))
    unmatched = ranges.unmatched_runs(bt.runs, bt.ranges).select("run_id", F.lit(True).alias("_unmatched"))

    def pct_bad(c: str):
        return F.col(c).isNotNull() & ((F.col(c) < 0) | (F.col(c) >= COST_LIMIT))

    def neg(c: str):
        return F.col(c).isNotNull() & (F.col(c) < 0)

    bad_costs = (pct_bad("fee_maker") | pct_bad("fee_taker") | pct_bad("slippage") | neg("asset0") | neg("currency0")
                 | (F.col("fee_using").isNotNull() & ~F.col("fee_using").isin("maker", "taker")))
    out = (n.join(names, "strategy", "left").join(unmatched, "run_id", "left")
           .select("run_id", "bad_bounds",
                   F.coalesce(F.col("date_start") >= F.col("date_end"), F.lit(False)).alias("inverted"),
                   F.col("_known").isNull().alias("unknown_strategy"),
                   json_object("params").isNull().alias("bad_params"),
                   F.col("_unmatched").isNotNull().alias("unmatched"),
                   F.coalesce(bad_costs, F.lit(False)).alias("bad_costs")))
    flags = ["bad_bounds", "inverted", "unknown_strategy", "bad_params", "unmatched", "bad_costs"]
    valid = F.lit(True)
    for f in flags:
        valid = valid & ~F.col(f)
    return out.withColumn("valid", valid)


def validate_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Check every request; invalid runs are written to quarantine with their flags."""
    bt = Backtests(spark, folder)
    flags = validation_flags(bt)
    path = fresh_path(spark, "runs-quarantine")
    bt.runs.join(flags.where(~F.col("valid")), "run_id").write.mode("overwrite").parquet(path)
    return flags


def check_strategy_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Which registered strategies can be served."""
    s = read_table(spark, folder, "strategies")
    window_ok = (F.col("kind") == "native") | (F.col("window_size").isNotNull() & (F.col("window_size") >= 1))
    out = s.select("name", "kind", F.coalesce(window_ok, F.lit(False)).alias("window_ok"),
                   F.coalesce(F.col("protocol_version") == 1, F.lit(False)).alias("protocol_ok"),
                   json_object("params").isNotNull().alias("params_ok"))
    return out.withColumn("usable", F.col("window_ok") & F.col("protocol_ok") & F.col("params_ok"))


def pull_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's stored candles between its resolved bounds, at its candle size."""
    return Backtests(spark, folder).pulled


def trailing_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each run candle's full window of its strategy's last n candles."""
    bt = Backtests(spark, folder)
    reg = bt.strategies.where(F.col("window_size") >= 1).select(F.col("name").alias("strategy"), "window_size")
    used = bt.runs.select("run_id", "strategy").join(reg, "strategy").select("run_id", "window_size")
    largest = used.agg(F.max("window_size")).first()[0] or 1
    return strategies.trailing_windows(bt.pulled.join(used, KEY), KEY, "window_size", largest).select("run_id", "ts", "window")


def trim_warmup(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's candles after its warm-up, numbered from the first candle."""
    return Backtests(spark, folder).trimmed.select("run_id", "ts", "candle_index", "close")


def macd(spark: SparkSession, folder: str) -> DataFrame:
    """EMAs, MACD line, signal and histogram over each MACD run's closes."""
    return Backtests(spark, folder).macd_rows


def threshold_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Advice of each MACD run's candle from its histogram and thresholds."""
    return Backtests(spark, folder).signals().select("run_id", "ts", "hist", "advice")


def advise_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Checksum advice on the candles of every checksum run; runs naming an
    unknown strategy are written to an error table."""
    bt = Backtests(spark, folder)
    bt.unknown_strategy_runs().write.mode("overwrite").parquet(fresh_path(spark, "unknown-strategy"))
    return bt.checksum_advice().select("run_id", "ts", "strategy", "window_size", "advice")


def advice_to_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Alternating buy and sell trades from each run's advice after warm-up."""
    return Backtests(spark, folder).trades


def trade_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Each run trade with its amount and balance after costs."""
    return Backtests(spark, folder).ledger


def pair_roundtrips(spark: SparkSession, folder: str) -> DataFrame:
    """Closed round trips of each run."""
    return Backtests(spark, folder).roundtrips


def run_trade_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Fees and slippage that each reported run pays over its trades."""
    bt = Backtests(spark, folder)
    reported = bt.curve.select(*KEY).distinct()
    return trades.trade_costs(bt.ledger, bt.settings.join(reported, KEY, "left_semi"))


SWEEP_PAIRS = [(short, long) for short in (5, 10, 15) for long in (21, 30, 40)]
DEFAULT_PAIR = (indicators.MACD_DEFAULTS["short"], indicators.MACD_DEFAULTS["long"])


class Sweep(Backtests):
    """MACD backtests of pairs of short and long spans over whole candle series.

    ``candles`` holds one series per market; each pair of a market becomes a run with
    default settings, so all stages of the backtest pipeline apply as they are.
    """

    def __init__(self, candles: DataFrame, minutes: int, pairs: list[tuple[int, int]] = SWEEP_PAIRS):
        settings_of = F.array(*[F.struct(F.lit(a).alias("short"), F.lit(b).alias("long")) for a, b in pairs])
        params = F.to_json(F.struct("short", "long"))
        settings = {"candle_size": "int", "history": "int", "fee_maker": "double", "fee_taker": "double",
                    "fee_using": "string", "slippage": "double", "asset0": "double", "currency0": "double",
                    "risk_free": "double"}
        self.runs = self._cut(
            candles.select(*MARKET).distinct().select(*MARKET, F.inline(settings_of))
            .withColumns({"run_id": F.xxhash64(*MARKET, "short", "long"), "strategy": F.lit(MACD_NAME), "params": params})
            .withColumns({name: F.lit(None).cast(kind) for name, kind in settings.items()})
            .withColumn("candle_size", F.lit(minutes)))
        self.series = candles

    @cached_property
    def pulled(self) -> DataFrame:
        return self._cut(self.series.join(self.runs.select("run_id", *MARKET), MARKET)
                         .select("run_id", "ts", "open", "high", "low", "close", "volume", "trades").repartition(*KEY))

    @cached_property
    def advice(self) -> DataFrame:
        return self.signals().select("run_id", "ts", "advice")


def paper_trades(candles: DataFrame, minutes: int) -> DataFrame:
    """Trades of the default MACD strategy with default costs and holdings, per market of ``candles``."""
    sweep = Sweep(candles, minutes, [DEFAULT_PAIR])
    return (sweep.ledger.join(sweep.runs.select("run_id", *MARKET), KEY)
            .select(*MARKET, "ts", "action", "price", "amount", "balance"))


def macd_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return, drawdown and risk of a grid of MACD settings on every market's hourly candles."""
    from barwise.plans.market import HOUR, resample_ticks
    sweep = Sweep(resample_ticks(spark, folder), HOUR)
    curve = sweep._cut(sweep.curve)
    deepest = curve.groupBy(*KEY).agg(F.min("stratDrawdown").alias("maxDrawdown"))
    return (sweep.runs.select("run_id", *MARKET, "short", "long").join(sweep.report(curve), KEY).join(deepest, KEY)
            .select(*MARKET, "short", "long", "relativeProfit", "market", "relativeAlpha", "trades", "exposure",
                    "sharpe", "maxDrawdown"))


def choose_settings(returns: DataFrame, keys: list[str]) -> DataFrame:
    """Each series' best pair by one month's return, with what it earns in the next month.

    ``returns`` has keys, short, long, month, marketProfit and stratProfit. Returns count as equal up
    to nine decimals; then the smaller short span wins, then the smaller long one.
    """
    rank = F.struct(no_neg_zero(F.round("stratProfit", 9)), -F.col("short"), -F.col("long"))
    chosen = (returns.where("stratProfit is not null").groupBy(*keys, F.last_day(F.add_months("month", 1)).alias("month"))
              .agg(F.max_by(F.struct("short", "long", F.col("stratProfit").alias("trainProfit")), rank).alias("best"))
              .select(*keys, "month", "best.*"))
    return (chosen.join(returns, [*keys, "month", "short", "long"])
            .select(*keys, "month", "short", "long", "trainProfit", "stratProfit", "marketProfit"))


def walk_forward(spark: SparkSession, folder: str) -> DataFrame:
    """What each market's best MACD setting of one month earns in the next month."""
    from barwise.plans.market import HOUR, resample_ticks
    sweep = Sweep(resample_ticks(spark, folder), HOUR)
    returns = sweep._cut(sweep.monthly().join(sweep.runs.select("run_id", *MARKET, "short", "long"), KEY))
    return choose_settings(returns, MARKET)


def portfolio_curve(curves: DataFrame, keys: list[str]) -> DataFrame:
    """Mean value and drawdown of a portfolio that gives every series of ``curves`` an equal share at the start.

    A series counts 1 before its first row and its last value in hours without one. So only
    changes are added up, per ts in parallel and then over the distinct times.
    """
    of_series = Window.partitionBy(*keys).orderBy("ts")
    change = {name: F.col(name) - F.coalesce(F.lag(name).over(of_series), F.lit(1.0)) for name in ("marketP", "stratP")}
    starts = F.lag("ts").over(of_series).isNull().cast("long")
    steps = (curves.select("ts", starts.alias("markets"), *[c.alias(name) for name, c in change.items()])
             .groupBy("ts").agg(*[F.sum(name).alias(name) for name in ("markets", *change)]))
    in_time = Window.orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.sum("markets").over(Window.partitionBy())
    means = steps.select("ts", F.sum("markets").over(in_time).alias("markets"),
                         *[(F.sum(name).over(in_time) / share + 1).alias(name) for name in change])
    peaks = means.withColumns({"marketMax": F.max("marketP").over(in_time), "stratMax": F.max("stratP").over(in_time)})
    return equity.drawdown(peaks)


def portfolio_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Value of the default MACD strategy on all markets as one portfolio, hour by hour."""
    from barwise.plans.market import HOUR, resample_ticks
    return portfolio_curve(Sweep(resample_ticks(spark, folder), HOUR, [DEFAULT_PAIR]).curve, KEY)


EQUITY_COLUMNS = ["run_id", "ts", "close", "action", "amount", "balance", "entryBalance", "exitBalance", "lastAction",
                  "profit", "currentBalance", "marketP", "stratP", "marketMax", "stratMax", "marketDrawdown",
                  "stratDrawdown"]


def run_equity_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The per-candle equity frame of each computed run."""
    return Backtests(spark, folder).curve.select(*EQUITY_COLUMNS)


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report and risk figures of each computed run."""
    return Backtests(spark, folder).report()


def run_monthly_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Market and strategy return within each month of each computed run."""
    return Backtests(spark, folder).monthly()


def backtest_runs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Evaluate every run end to end and write report, joint and monthly tables.

    Returns the report joined with each run's market, strategy and size.
    """
    bt = Backtests(spark, folder)
    out = out or fresh_path(spark, "backtests")
    # The curve and the round trips are written once; report and monthly
    # tables are read from them instead of re-running the pipeline.
    bt.curve.write.mode("overwrite").parquet(f"{out}/curve")
    bt.roundtrips.write.mode("overwrite").parquet(f"{out}/roundtrips")
    curve = spark.read.parquet(f"{out}/curve")
    roundtrips = spark.read.parquet(f"{out}/roundtrips")
    bt.report(curve, roundtrips).write.mode("overwrite").parquet(f"{out}/report")
    bt.monthly(curve).write.mode("overwrite").parquet(f"{out}/monthly")
    info = bt.runs.select("run_id", *MARKET, "candle_size", "strategy")
    return info.join(spark.read.parquet(f"{out}/report"), KEY)
