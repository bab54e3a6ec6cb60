"""Aligning sparse events (indicator updates, trades, round trips) onto candles.

Events attach to the candle with the same key and the same ts; an event off
the candle grid attaches to nothing and events sharing a ts multiply rows,
exactly as equi-joins do. All joins here are on (key, ts) and merge two
shuffled sides, so no node has to hold a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INDICATOR_PREFIX = "ind_"


def join_events(frame: DataFrame, events: DataFrame, keys: list[str]) -> DataFrame:
    """Every row of ``frame`` with the events of its key and ts, or one row with none.

    Events are never broadcast: Spark does not count the rows that an array unpacks to,
    takes a large table of events for a small one and would send all of it to every node.
    """
    return frame.join(events.hint("merge"), [*keys, "ts"], "left")


def flatten_indicators(updates: DataFrame, keys: list[str]) -> DataFrame:
    """One row per update and indicator key: name = ind_<key>, value as a number.

    JSON null, and anything that is not a number, gives a NULL value; keys an
    update lacks give no row.
    """
    return (updates.select(*keys, "update_pos", "ts", F.explode("indicators").alias("k", "v"))
            .select(*keys, "update_pos", "ts",
                    F.concat(F.lit(INDICATOR_PREFIX), F.col("k")).alias("name"),
                    F.try_variant_get(F.col("v"), "$", "double").alias("value")))


def join_indicators(candles: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Candles with the indicator map of the update that shares their ts.

    When several updates share a ts, a later update's value wins per name.
    Candles without an update get NULL.
    """
    flat = flatten_indicators(updates, keys)
    per_name = flat.groupBy(*keys, "ts", "name").agg(F.max_by("value", "update_pos").alias("value"))
    maps = (per_name.groupBy(*keys, "ts")
            .agg(F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("indicators")))
    stamps = updates.select(*keys, "ts").distinct()
    per_ts = (join_events(stamps, maps, keys)
              .withColumn("indicators", F.coalesce("indicators", F.create_map().cast("map<string,double>"))))
    return join_events(candles.select(*keys, "ts", "close"), per_ts, keys)


def indicator_columns(frame: DataFrame, updates: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Rows of a joint frame with the named indicators as columns and all others in the map ``ind_other``.

    A row takes the indicators of each update that shares its ts, so several updates repeat it;
    ``profit`` then counts for the first update only. Names match exactly. An indicator that is
    missing or no number is NULL, and so is ``ind_other`` without further ones.
    """
    number = lambda value: F.try_variant_get(value, "$", "double")
    others = F.map_filter("indicators", lambda key, _: ~key.isin(names))
    other = F.transform_values(F.transform_keys(others, lambda key, _: F.concat(F.lit(INDICATOR_PREFIX), key)),
                               lambda _, value: number(value))
    first = F.min("update_pos").over(Window.partitionBy(*keys, "ts"))
    columns = [number(F.try_element_at("indicators", F.lit(name))).alias(INDICATOR_PREFIX + name) for name in names]
    wide = updates.select(*keys, "ts", *columns, F.when(F.size(other) > 0, other).alias(f"{INDICATOR_PREFIX}other"),
                          (F.col("update_pos") > first).alias("_repeats"))
    return (join_events(frame, wide, keys)
            .withColumn("profit", F.when(F.col("_repeats"), 0.0).otherwise(F.col("profit"))).drop("_repeats"))


def join_trades(candles: DataFrame, trades: DataFrame, keys: list[str]) -> DataFrame:
    """Each candle with every trade stamped at its ts, or one row with no trade."""
    t = trades.select(*keys, "ts", "trade_pos", "action", "price", "amount", "balance")
    return (join_events(candles.select(*keys, "ts", "open", "high", "low", "close"), t, keys)
            .select(*keys, "ts", "trade_pos", "open", "high", "low", "close", "action", "price", "amount",
                    "balance"))


def roundtrip_sides(roundtrips: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    entry = roundtrips.select(*keys, F.col("entryAt").alias("ts"), "entryBalance")
    exit_ = roundtrips.select(*keys, F.col("exitAt").alias("ts"), "exitBalance")
    return entry, exit_


def join_roundtrip_balances(frame: DataFrame, roundtrips: DataFrame, keys: list[str]) -> DataFrame:
    """Entry balance on the entry candle and exit balance on the exit candle."""
    entry, exit_ = roundtrip_sides(roundtrips, keys)
    return join_events(join_events(frame, entry, keys), exit_, keys)
