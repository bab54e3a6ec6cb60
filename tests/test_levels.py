"""Ranges read from candles of several sizes, and stretches that cross midnight."""

from __future__ import annotations

import random

from barwise.operators.levels import candle_levels, candles_in_ranges
from barwise.operators.ranges import discover_ranges
from pyspark.sql import functions as F
from tests.small_tables import MARKET, START, at


def minute_candles(spark, minutes):
    rows = [("x", "A", "B", at(60 * m), float(m % 97), float(m % 89), m) for m in minutes]
    df = spark.createDataFrame(rows, "exchange string, asset string, currency string, ts timestamp, open double, close double, trades long")
    return df.withColumns({"high": F.greatest("open", "close"), "low": F.least("open", "close"), "volume": F.col("trades").cast("double")})


def test_ranges_equal_their_minutes(spark):
    draw = random.Random(5)
    stored = sorted(draw.sample(range(4 * 1440), 3000))
    bounds = [(0, 4 * 1440), (-90, 9 * 1440), (1440, 2880), (61, 119), (59.5, 180.25), (700, 700), (900, 800), (100, 5000)]
    wanted = [(i, a, b, size) for i, (a, b, size) in enumerate(
        (a, b, size) for a, b in bounds for size in (1, 7, 60, 90, 240, 1440, 2880))]
    ranges = spark.createDataFrame([(i, *MARKET.values(), size, at(60 * a), at(60 * b)) for i, a, b, size in wanted],
                                   "run_id int, exchange string, asset string, currency string, candle_size int, "
                                   "date_start timestamp, date_end timestamp")
    got = candles_in_ranges(candle_levels(minute_candles(spark, stored)), ranges, "run_id")
    expected = set()
    for i, a, b, size in wanted:
        buckets = {}
        for m in stored:
            if a <= m < b:
                buckets.setdefault((START // 60 + m) // size * size * 60, []).append(m)
        for start, ms in buckets.items():
            prices = [p for m in ms for p in (m % 97, m % 89)]
            expected.add((i, start, ms[0] % 97, max(prices), min(prices), ms[-1] % 89, sum(ms), sum(ms)))
    rows = got.select("run_id", F.unix_seconds("ts"), "open", "high", "low", "close", "volume", "trades").collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_stretches_cross_midnight(spark):
    stored = [*range(1430, 1450), 1451, *range(2000, 2 * 1440 + 5), 5 * 1440]
    got = discover_ranges(minute_candles(spark, stored)).orderBy("range_pos").select(
        "range_pos", F.unix_seconds("range_from"), F.unix_seconds("range_to"), "n_candles").collect()
    when = lambda minute: START + 60 * minute
    assert [tuple(r) for r in got] == [(0, when(1430), when(1450), 20), (1, when(1451), when(1452), 1),
                                       (2, when(2000), when(2885), 885), (3, when(7200), when(7201), 1)]
