"""Catalog ranges: loading snapshots, finding stored stretches, resolving bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import seconds_between
from barwise.functions.dates import iso_text, parse_bound
from barwise.sources.tables import MARKET

RANGE_COLUMNS = ["dataset_id", "range_pos", "scanned_at", *MARKET, "range_from", "range_to"]


def catalog_ranges(datasets: DataFrame) -> DataFrame:
    """One row per dataset and listed range, in list order (range_pos is 0-based).

    Null or empty range lists give no rows; inverted, unordered and repeated
    ranges are kept as listed.
    """
    return (datasets
            .select("dataset_id", "scanned_at", *MARKET, F.posexplode("ranges").alias("range_pos", "r"))
            .select("dataset_id", F.col("range_pos").cast("int").alias("range_pos"), "scanned_at", *MARKET,
                    F.timestamp_seconds("r.from").alias("range_from"),
                    F.timestamp_seconds("r.to").alias("range_to")))


def _join_stretches(stretches: DataFrame, keys: list[str], step: int) -> DataFrame:
    """Join the stretches (first, last, n) of a series that follow each other within ``step`` seconds.

    ``pos`` numbers the joined ones from 0 in time order.
    """
    w = Window.partitionBy(*keys).orderBy("first")
    apart = F.coalesce(seconds_between(F.lag("last").over(w), "first") > step, F.lit(True))
    return (stretches.withColumn("apart", apart.cast("int"))
            .withColumn("pos", F.sum("apart").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - 1)
            .groupBy(*keys, "pos").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")))


def discover_ranges(candles: DataFrame, minutes: int = 1) -> DataFrame:
    """Contiguous stretches of stored candles per market.

    A gap longer than one candle starts a new stretch; range_to is the last
    start plus one candle, and range_pos numbers the stretches from 0 in time
    order. Candles are joined within each day first, so that a market's history
    reaches a single task only as a few stretches a day.
    """
    step = 60 * minutes
    single = candles.select(*MARKET, F.to_date("ts").alias("day"), F.col("ts").alias("first"), F.col("ts").alias("last"),
                            F.lit(1).alias("n"))
    found = _join_stretches(_join_stretches(single, [*MARKET, "day"], step), MARKET, step)
    return found.select(*MARKET, F.col("pos").cast("int").alias("range_pos"), F.col("first").alias("range_from"),
                        (F.col("last") + F.expr(f"make_interval(0, 0, 0, 0, 0, {minutes}, 0)")).alias("range_to"),
                        F.col("n").alias("n_candles"))


def normalize_bounds(runs: DataFrame) -> DataFrame:
    """Typed bounds read as UTC instants and ISO text; bad_bounds flags unreadable ones."""
    start, end = parse_bound("date_start"), parse_bound("date_end")
    bad = ((F.col("date_start").isNotNull() & start.isNull())
           | (F.col("date_end").isNotNull() & end.isNull()))
    return (runs
            .withColumn("bad_bounds", bad)
            .withColumn("date_start", start)
            .withColumn("date_end", end)
            .withColumn("date_start_iso", iso_text("date_start"))
            .withColumn("date_end_iso", iso_text("date_end")))


def first_ranges(ranges: DataFrame) -> DataFrame:
    """Each market's first listed range: smallest (dataset_id, range_pos)."""
    return (ranges.groupBy(*MARKET)
            .agg(F.min_by(F.struct("range_from", "range_to"), F.struct("dataset_id", "range_pos")).alias("r"))
            .select(*MARKET, F.col("r.range_from").alias("range_from"), F.col("r.range_to").alias("range_to")))


def resolve_bounds(runs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Fill missing bounds from the market's first catalog range.

    ``runs`` carries parsed bounds (see normalize_bounds). Runs with
    unreadable bounds, and runs that miss a bound and have no range, are left
    out. Two given bounds need no range. The range table has one row per market
    after the pick, so the join never multiplies runs.
    """
    ok = runs.where(~F.col("bad_bounds"))
    first = first_ranges(ranges).withColumn("has_range", F.lit(True))
    joined = ok.join(first, MARKET, "left")
    open_ended = F.col("date_start").isNull() | F.col("date_end").isNull()
    return (joined
            .where(~open_ended | F.col("has_range").isNotNull())
            .withColumn("start_imputed", F.col("date_start").isNull())
            .withColumn("end_imputed", F.col("date_end").isNull())
            .withColumn("date_start", F.coalesce("date_start", "range_from"))
            .withColumn("date_end", F.coalesce("date_end", "range_to"))
            .drop("range_from", "range_to", "has_range"))


def unmatched_runs(runs: DataFrame, ranges: DataFrame, strict: bool = False) -> DataFrame:
    """Runs that lack a bound and whose market has no catalog range at all.

    With ``strict`` the result raises an error as soon as such a run exists,
    for pipelines that must not run with unresolvable requests.
    """
    start_null, end_null = F.col("date_start").isNull(), F.col("date_end").isNull()
    markets = ranges.select(*MARKET).distinct()
    out = (runs.where(start_null | end_null)
           .join(markets, MARKET, "left_anti")
           .select("run_id", *MARKET,
                   F.when(start_null & end_null, "both").when(start_null, "start").otherwise("end")
                   .alias("missing")))
    if strict:
        message = F.concat(F.lit("no catalog range for the market of run "), F.col("run_id").cast("string"))
        out = out.withColumn("missing", F.coalesce(F.raise_error(message).cast("string"), F.col("missing")))
    return out


def filter_markets(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Rows of ``df`` whose (exchange, asset, currency) appears in ``markets``,
    compared exactly; each row appears once however often its market is named."""
    return df.join(markets.select(*MARKET).distinct(), MARKET, "left_semi").select(*df.columns)


def latest_snapshots(datasets: DataFrame) -> DataFrame:
    """Each market's latest catalog row: greatest scanned_at, ties to the larger dataset_id."""
    cols = ["dataset_id", "scanned_at", "ranges"]
    return (datasets.groupBy(*MARKET)
            .agg(F.max_by(F.struct(*cols), F.struct("scanned_at", "dataset_id")).alias("d"))
            .select(*MARKET, "d.*"))


def _merged_minute_spans(snapshots: DataFrame) -> DataFrame:
    """Union of a snapshot's non-inverted ranges as disjoint spans of minute indexes."""
    spans = (snapshots
             .select(*MARKET, F.explode("ranges").alias("r"))
             .where(F.col("r.from").isNotNull() & F.col("r.to").isNotNull() & (F.col("r.from") <= F.col("r.to")))
             .select(*MARKET,
                     F.ceil(F.col("r.from") / 60).cast("long").alias("a"),
                     F.floor(F.col("r.to") / 60).cast("long").alias("b"))
             .where(F.col("a") <= F.col("b")))
    w = Window.partitionBy(*MARKET).orderBy("a", "b")
    reach = F.max("b").over(w.rowsBetween(Window.unboundedPreceding, -1))
    grouped = (spans.withColumn("new", F.coalesce(F.col("a") > reach, F.lit(True)))
               .withColumn("g", F.sum(F.col("new").cast("int")).over(
                   w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return grouped.groupBy(*MARKET, "g").agg(F.min("a").alias("a"), F.max("b").alias("b"))


def catalog_store_diff(datasets: DataFrame, candles: DataFrame) -> DataFrame:
    """Minutes covered by the latest catalog snapshot, by the store, or by both.

    The catalog side is counted from merged spans, never minute by minute. The
    store side joins candles to the spans on (market, day) and then checks the
    exact bounds, so a long span never lands in one task. Spans count up to their scan, as
    later candles do; a range that runs far into the future adds no days.
    """
    snaps = latest_snapshots(datasets)
    spans = _merged_minute_spans(snaps)
    catalog = (spans.groupBy(*MARKET).agg(F.sum(F.col("b") - F.col("a") + 1).alias("catalog_minutes")))
    first, last = F.floor(F.col("a") / 1440), F.floor(F.least(F.col("b"), F.unix_seconds("scanned_at") / 60) / 1440)
    day_spans = (spans.join(snaps.select(*MARKET, "scanned_at"), MARKET).where(first <= last)
                 .withColumn("day", F.explode(F.sequence(first.cast("long"), last.cast("long"))))
                 .select(*MARKET, "day", "a", "b"))
    store = (candles.select(*MARKET, "ts")
             .join(snaps.select(*MARKET, "scanned_at"), MARKET)
             .where(F.col("ts") < F.col("scanned_at"))
             .withColumn("m", F.floor(F.unix_seconds("ts") / 60).cast("long"))
             .withColumn("day", F.floor(F.col("m") / 1440).cast("long")))
    matched = store.alias("s").join(
        day_spans.alias("c"),
        [F.col(f"s.{k}") == F.col(f"c.{k}") for k in MARKET] + [F.col("s.day") == F.col("c.day"),
                                                                 F.col("s.m").between(F.col("c.a"), F.col("c.b"))],
        "left")
    store_counts = (matched.groupBy(*[F.col(f"s.{k}").alias(k) for k in MARKET])
                    .agg(F.count(F.lit(1)).alias("store_minutes"), F.count("c.a").alias("both_minutes")))
    out = (snaps.select(*MARKET, "dataset_id", "scanned_at")
           .join(catalog, MARKET, "left")
           .join(store_counts, MARKET, "left")
           .fillna(0, subset=["catalog_minutes", "store_minutes", "both_minutes"]))
    return out.select(*MARKET, "dataset_id", "scanned_at",
                      F.col("catalog_minutes").cast("long").alias("catalog_minutes"),
                      F.col("store_minutes").cast("long").alias("store_minutes"),
                      F.col("both_minutes").cast("long").alias("both_minutes"),
                      (F.col("catalog_minutes") - F.col("both_minutes")).cast("long").alias("catalog_only"),
                      (F.col("store_minutes") - F.col("both_minutes")).cast("long").alias("store_only"))


__all__ = ["catalog_ranges", "discover_ranges", "normalize_bounds", "resolve_bounds", "unmatched_runs",
           "catalog_store_diff", "latest_snapshots", "first_ranges", "iso_text"]
