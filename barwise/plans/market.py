"""Jobs over market data: ingesting prints, candles and advice logs,
resampling, catalog coverage, drawdowns, monthly returns and strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions.columns import exact
from barwise.operators import equity, ingest, ranges, resample, strategies, trades
from barwise.operators.monthly import monthly_endpoints, monthly_return
from barwise.plans.store import clean_table, is_store
from barwise.session import fresh_path
from barwise.sources.tables import MARKET, read_table

HOUR = 60
DAY = 1440


def write_table(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table and return it read back with the schema it was written with."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def clean_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return clean_table(spark, folder, "ticks")


def candles_from_prints(spark: SparkSession, folder: str, minutes: int) -> DataFrame:
    """Candles of every market from its valid prints, which a store holds without copies."""
    if is_store(spark, folder):
        return resample.resample_ticks(clean_ticks(spark, folder), minutes, MARKET)
    valid = read_table(spark, folder, "ticks").where(ingest.tick_reason().isNull())
    return resample.resample_ticks(valid, minutes, MARKET, copies=True)


def clean_candles(spark: SparkSession, folder: str) -> DataFrame:
    return clean_table(spark, folder, "candles")


def ingest_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and de-duplicate raw prints, quarantine bad rows, write the clean table.

    The clean table is laid out by trade date, so date-bounded reads prune files.
    """
    clean, quarantine = ingest.clean_ticks(read_table(spark, folder, "ticks"), by_time=True)
    out = fresh_path(spark, "ticks")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    dated = clean.withColumn("trade_date", F.to_date("ts"))
    written = write_table(spark, dated, f"{out}/clean", ["trade_date"])
    return written.select(*ingest.TICK_COLUMNS)


def ingest_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the candle export, quarantine invalid rows and upsert the rest."""
    clean, quarantine = ingest.clean_candles(read_table(spark, folder, "candles"), by_time=True)
    out = fresh_path(spark, "candles")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    dated = clean.withColumn("candle_date", F.to_date("ts"))
    written = write_table(spark, dated, f"{out}/clean", ["candle_date"])
    return written.select(*ingest.CANDLE_COLUMNS)


def ingest_advice_log(spark: SparkSession, folder: str) -> DataFrame:
    """Parse strategy answers, keep the latest usable one per candle, quarantine the rest."""
    clean, quarantine = ingest.clean_advice(read_table(spark, folder, "advice_log"))
    out = fresh_path(spark, "advice")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    cols = [*ingest.ADVICE_SERIES, "ts", "signal_id", "received_at", "advice", "extras"]
    return write_table(spark, clean.select(*cols), f"{out}/clean")


def discover_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Contiguous stretches of stored one-minute candles per market."""
    return ranges.discover_ranges(clean_candles(spark, folder))


def backfill_candles(spark: SparkSession, folder: str) -> DataFrame:
    """The candle store with its missing minutes built from trade prints, written as a new table."""
    store = ingest_candles(spark, folder).drop("candle_id")
    built = resample.resample_ticks(ingest_ticks(spark, folder), 1, MARKET)
    missing = built.join(store.select(*MARKET, "ts"), [*MARKET, "ts"], "left_anti")
    complete = store.withColumn("source", F.lit("store")).unionByName(missing.withColumn("source", F.lit("ticks")))
    return write_table(spark, complete, fresh_path(spark, "completed-candles"))


def scan_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly candles of every catalogued market within the first range that the catalog lists for it."""
    first = ranges.first_ranges(ranges.catalog_ranges(read_table(spark, folder, "datasets")))
    inside = clean_candles(spark, folder).join(first, MARKET).where("ts >= range_from and ts < range_to")
    return resample.resample_candles(inside, HOUR, MARKET, with_vwp=False)


def catalog_store_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes the latest catalog snapshot and the store cover, alone or together."""
    return ranges.catalog_store_diff(read_table(spark, folder, "datasets"), clean_candles(spark, folder))


def filter_market(spark: SparkSession, folder: str) -> DataFrame:
    """Clean prints of the markets that backtest requests name (exact match)."""
    wanted = ranges.filter_markets(read_table(spark, folder, "ticks"), read_table(spark, folder, "runs"))
    return ingest.clean_ticks(wanted)[0]


FEBRUARY = ("2024-02-01", "2024-02-29")


def slice_days_of(candles: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Candles from first_day 00:00 UTC up to the end of last_day (whole last day kept)."""
    lo = F.to_timestamp(F.lit(first_day))
    hi = F.to_timestamp(F.date_add(F.to_date(F.lit(last_day)), 1))
    return candles.where((F.col("ts") >= lo) & (F.col("ts") < hi))


def slice_days(spark: SparkSession, folder: str) -> DataFrame:
    """Clean store candles of February 2024."""
    return slice_days_of(clean_candles(spark, folder), *FEBRUARY)


def resample_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly OHLCV candles with volume-weighted price from clean prints."""
    return candles_from_prints(spark, folder, HOUR)


def resample_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Clean one-minute store candles rolled up to hourly candles."""
    return resample.resample_candles(clean_candles(spark, folder), HOUR, MARKET)


def drawdown_from_ticks(ticks: DataFrame, keys: list[str] = MARKET) -> DataFrame:
    """Hourly close, relative price, running peak and drawdown per market."""
    return drawdown_of(resample.resample_ticks(ticks, HOUR, keys), keys)


def drawdown_of(hourly: DataFrame, keys: list[str] = MARKET) -> DataFrame:
    hourly = hourly.select(*keys, "ts", "close")
    return equity.market_drawdown(hourly, keys).select(*keys, "ts", "close", "marketP", "marketMax", "marketDrawdown")


def hourly_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """How far below its running peak each market's hourly close sits."""
    return drawdown_of(candles_from_prints(spark, folder, HOUR))


def monthly_returns_of(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Buy-and-hold return within each month from daily closes."""
    ends = monthly_endpoints(daily, keys, ["ts"], ["close"])
    return ends.withColumn("marketProfit", monthly_return("fclose", "lclose"))


def market_monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Each market's return within every calendar month from daily closes of clean prints."""
    daily = candles_from_prints(spark, folder, DAY)
    return monthly_returns_of(daily, MARKET).select(*MARKET, "month", "fclose", "lclose", "marketProfit")


def checksum_advice(spark: SparkSession, folder: str) -> DataFrame:
    """The bundled checksum strategy on every market's clean one-minute candles."""
    out = strategies.checksum_advice(clean_candles(spark, folder), MARKET)
    return out.select(*MARKET, "ts", "advice")


def apply_strategy_to(candles: DataFrame, strategy: strategies.Strategy) -> DataFrame:
    return strategies.apply_strategy(candles, strategy, MARKET)


def apply_strategy(spark: SparkSession, folder: str) -> DataFrame:
    """A user strategy (here the bundled checksum strategy, written as user
    code) called on every full window of each market's clean candles."""
    return apply_strategy_to(clean_candles(spark, folder), strategies.ChecksumStrategy())


def apply_strategies(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered checksum strategy, each with its own window, on hourly store candles.

    Candles are sorted once per market. Each distinct window size gives one advice per
    candle, which then joins all strategies of that size.
    """
    from barwise.plans.runs import usable_checksums, window_sizes
    registry = usable_checksums(read_table(spark, folder, "strategies"))
    hourly = resample.resample_candles(clean_candles(spark, folder), HOUR, MARKET)
    return (checksum_by_window(hourly, MARKET, window_sizes(registry)).join(registry, "window_size")
            .select("strategy", "window_size", "protocol_version", *MARKET, "ts", F.col("expected").alias("advice")))


# User code that is served by name.
SERVED = {"dummy": strategies.ChecksumStrategy(5), "trend": strategies.TrendStrategy(12),
          "breakout": strategies.BreakoutStrategy(20)}


def named_strategy_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Several user-written strategies, each with its own window, on hourly store candles."""
    hourly = resample.resample_candles(clean_candles(spark, folder), HOUR, MARKET)
    return strategies.apply_named_strategies(hourly, SERVED, MARKET).drop("extras")


def advice_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """How late advice arrives after its candle closes, per strategy and candle size.

    Percentiles are approximate (Greenwald-Khanna sketches, merged map-side),
    with an accuracy that keeps every answer within 1% of the exact rank.
    """
    raw = read_table(spark, folder, "advice_log").dropDuplicates(["signal_id"])
    close = F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("candle_size"), F.lit(0))
    lat = raw.withColumn("latency", (F.unix_micros("received_at") - F.unix_micros(close)) / F.lit(1e6))
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], 1000)
    return (lat.groupBy("strategy", "candle_size")
            .agg(F.count(F.lit(1)).alias("n"), F.max("latency").alias("max_latency"), q.alias("q"))
            .select("strategy", "candle_size", "n", "max_latency", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def checksum_by_window(candles: DataFrame, keys: list[str], sizes: list[int]) -> DataFrame:
    """Rows (keys, ts, window_size, expected): checksum advice of every candle for each window size."""
    w = Window.partitionBy(*keys).orderBy("ts")

    def advised(n: int):
        total = F.sum("row_total").over(w.rowsBetween(1 - n, Window.currentRow))
        return F.struct(F.lit(n).alias("window_size"),
                        F.when(F.row_number().over(w) >= n, strategies.checksum_word(total)).alias("expected"))

    rows = strategies.row_total(candles).withColumn("_by_size", F.array(*map(advised, sizes or [1])))
    return rows.select(*keys, "ts", F.inline("_by_size"))


def audit_advice(advice: DataFrame, registry: DataFrame, prints: DataFrame) -> DataFrame:
    """Compare logged advice of checksum strategies with their advice on candles rebuilt from ``prints``.

    Prints become minutes once, with exact volumes; the minutes are then rolled up to every candle size
    that a market's log names. ``registry`` has strategy and window_size. The verdict is
    ``unchecked`` where no full window ends at the logged time.
    """
    from barwise.plans.runs import window_sizes
    audited = advice.join(registry.select("strategy", "window_size"), "strategy")
    series = [*MARKET, "candle_size"]
    minutes = resample.resample_ticks(prints.withColumn("size", exact("size")), 1, MARKET, copies=True)
    sizes = audited.where("candle_size >= 1").select(*series).distinct()
    candles = resample.resample_candles(minutes.join(sizes, MARKET), "candle_size", series, with_vwp=False)
    expected = checksum_by_window(candles, series, window_sizes(registry))
    verdict = F.when(F.col("expected").isNull(), "unchecked").when(F.col("expected") == F.col("advice"), "match")
    return (audited.join(expected, [*series, "ts", "window_size"], "left")
            .select(*ingest.ADVICE_SERIES, "ts", "signal_id", "advice", "expected", verdict.otherwise("mismatch").alias("verdict")))


def advice_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the advice given live is what the same strategy says on candles rebuilt from prints."""
    from barwise.plans.runs import usable_checksums
    advice = ingest.clean_advice(read_table(spark, folder, "advice_log"))[0]
    valid = read_table(spark, folder, "ticks").where(ingest.tick_reason().isNull())
    return audit_advice(advice, usable_checksums(read_table(spark, folder, "strategies")), valid)


def logged_advice_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Alternating buy and sell signals implied by each series' logged advice."""
    series = ingest.ADVICE_SERIES
    clean = ingest.clean_advice(read_table(spark, folder, "advice_log"))[0]
    w = Window.partitionBy(*series).orderBy("ts")
    advised = clean.select(*series, "ts", "advice").withColumn("next_ts", F.lead("ts").over(w))
    out = trades.advice_to_trades(advised, series)
    return out.select(*series, "ts", "advice_ts", "action")
