"""Small cases built in the tests: EMA, checksum, dates, advice, trades, laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.functions.advice import read_responses
from barwise.functions.dates import parse_bound
from barwise.operators import equity, indicators, joins, resample, strategies


def test_ema_small_case():
    assert indicators.ema(np.array([10, 11, 12, 11, 13.0]), 3) == pytest.approx([10, 10.5, 11.25, 11.125, 12.0625])


def _candles(spark, totals):
    base = dt.datetime(2024, 1, 1)
    rows = [("x", "A", "USD", base + dt.timedelta(minutes=i), t - 3.0, 1.0, 1.0, 1.0, 0.0, 0) for i, t in enumerate(totals)]
    return spark.createDataFrame(rows, "exchange string, asset string, currency string, ts timestamp, open double, "
                                       "high double, low double, close double, volume double, trades long")


def test_checksum_seven_candles(spark):
    df = strategies.checksum_advice(_candles(spark, [3, 3, 3, 3, 3, 4, 4]), ["exchange", "asset", "currency"])
    got = [r.advice for r in df.orderBy("ts").collect()]
    assert got == [None, None, None, None, "hold", "long", "short"]


def test_user_strategy_matches_native(spark):
    rng = np.random.default_rng(7)
    totals = [float(x) for x in np.round(rng.uniform(3, 50, 40), 5)]
    c = _candles(spark, totals)
    keys = ["exchange", "asset", "currency"]
    native = {r.ts: r.advice for r in strategies.checksum_advice(c, keys).collect()}
    # a tiny block size forces several blocks with overlap rows
    user = strategies.apply_strategy(c, strategies.ChecksumStrategy(), keys, block_rows=7).collect()
    assert len(user) == len(totals)
    assert {r.ts: r.advice for r in user} == native


def test_parse_bound(spark):
    cases = [("2024-02-29", dt.datetime(2024, 2, 29)), (" 2024-03-01T10:11:12Z ", dt.datetime(2024, 3, 1, 10, 11, 12)),
             ("2024-03-01 10:11:12", dt.datetime(2024, 3, 1, 10, 11, 12)), ("2024-02-30", None),
             ("2024-02-29 23:59:60", None), ("01/02/2024", None), ("2024-1-5", None), ("", None), (None, None)]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string").select(parse_bound("s").alias("t"))
    assert [r.t for r in df.collect()] == [want for _, want in cases]


def test_advice_forms(spark):
    # made-up strategy answers, including junk
    cases = ["long", '{"advice": "short", "p": 0.7}', '{"action": "hold"}', "LONG", " hold", '{"advice": "lo',
             '{"advice": null, "action": "long"}', "", None, "sideways"]
    df = spark.createDataFrame([(c,) for c in cases], "r string")
    got = [(x.advice, x.extras) for x in read_responses(df, "r").collect()]
    assert got[0] == ("long", None)
    assert got[1][0] == "short" and got[1][1].replace(" ", "") == '{"p":0.7}'
    assert got[2] == ("hold", None)
    assert [g[0] for g in got[3:6]] == [None, None, None]
    assert got[6] == ("long", None)
    assert [g[0] for g in got[7:]] == [None, None, None]


def test_trades_join_off_grid_and_first_row(spark):
    t0 = dt.datetime(2024, 1, 1)
    candles = spark.createDataFrame([(1, t0 + dt.timedelta(hours=i), 100.0 + i, 100.0 + i, 100.0 + i, 100.0 + i)
                                     for i in range(4)], "result_id long, ts timestamp, open double, high double, "
                                                          "low double, close double")
    trades = spark.createDataFrame(
        [(1, 0, t0, "buy", 100.0, 1.0, 100.0), (1, 1, t0 + dt.timedelta(hours=2, seconds=1), "sell", 102.0, 1.0, 102.0)],
        "result_id long, trade_pos int, ts timestamp, action string, price double, amount double, balance double")
    frame = joins.join_trades(candles, trades, ["result_id"])
    assert frame.count() == 4
    assert frame.where(F.col("trade_pos") == 1).count() == 0
    frame = frame.withColumn("startPrice", F.lit(100.0)).withColumn("startBalance", F.lit(100.0))
    curve = equity.equity_curve(frame, ["result_id"], ["ts", "trade_pos"]).orderBy("ts").collect()
    assert curve[0].profit is None
    assert curve[1].profit == pytest.approx(0.01)


def test_no_trades_keeps_start_balance(spark):
    t0 = dt.datetime(2024, 1, 1)
    frame = spark.createDataFrame([(1, t0 + dt.timedelta(days=i), 10.0 + i) for i in range(5)],
                                  "run_id long, ts timestamp, close double")
    frame = frame.select("*", F.lit(None).cast("string").alias("action"), F.lit(None).cast("double").alias("amount"),
                         F.lit(None).cast("double").alias("balance"), F.lit(10.0).alias("startPrice"),
                         F.lit(50.0).alias("startBalance"))
    curve = equity.equity_curve(frame, ["run_id"], ["ts"]).collect()
    assert {r.currentBalance for r in curve} == {50.0}
    assert {r.stratDrawdown for r in curve} == {0.0}


def test_two_step_resampling_equals_one(spark, sf_dir):
    from barwise.plans.market import clean_candles
    keys = ["exchange", "asset", "currency"]
    c = clean_candles(spark, sf_dir)
    direct = resample.resample_candles(c, 60, keys, with_vwp=False)
    two = resample.resample_candles(resample.resample_candles(c, 15, keys, with_vwp=False), 60, keys, with_vwp=False)
    # sums of doubles may differ in the last bits with the order of addition
    def rounded(df):
        return df.withColumn("volume", F.round("volume", 6))
    assert direct.count() == two.count()
    assert rounded(direct).exceptAll(rounded(two)).count() == 0


def test_drawdown_laws(spark, sf_dir):
    from barwise.plans.market import hourly_drawdown
    df = hourly_drawdown(spark, sf_dir)
    assert df.where(F.col("marketDrawdown") > 0).count() == 0
    bad_zero = df.where((F.col("marketDrawdown") == 0) != (F.col("marketP") == F.col("marketMax")))
    assert bad_zero.count() == 0


def test_named_strategies(spark):
    c = _candles(spark, [3, 3, 3, 3, 3, 4, 4])
    keys = ["exchange", "asset", "currency"]
    named = {"w5": strategies.ChecksumStrategy(5), "w3": strategies.ChecksumStrategy(3)}
    out = strategies.apply_named_strategies(c, named, keys).collect()
    assert len(out) == 14
    five = [r.advice for r in sorted((r for r in out if r.strategy == "w5"), key=lambda r: r.ts)]
    assert five == [None, None, None, None, "hold", "long", "short"]
    with pytest.raises(KeyError):
        strategies.apply_named_strategies(c, named, keys, ["nope"])


def test_unmatched_strict_raises(spark):
    from barwise.operators import ranges
    runs_df = spark.createDataFrame([(1, "x", "A", "USD", None, None)],
                                    "run_id long, exchange string, asset string, currency string, "
                                    "date_start timestamp, date_end timestamp")
    empty = spark.createDataFrame([], "exchange string, asset string, currency string")
    assert ranges.unmatched_runs(runs_df, empty).count() == 1
    with pytest.raises(Exception):
        ranges.unmatched_runs(runs_df, empty, strict=True).collect()


def test_catalog_range_in_milliseconds_adds_no_days(spark):
    """A made-up catalog row whose end is given in milliseconds covers the store without millions of days."""
    from barwise.operators.ranges import catalog_store_diff
    market = ("x", "A", "B")
    catalog = spark.createDataFrame([(1, dt.datetime(2024, 1, 2), *market, [(1_704_067_200, 1_704_067_200_000)])],
                                    "dataset_id long, scanned_at timestamp, exchange string, asset string, currency string, "
                                    "ranges array<struct<`from`:long,`to`:long>>")
    candles = spark.createDataFrame([(*market, dt.datetime(2023 + m // 2, 12 if m < 2 else 1, 31 if m < 2 else 1, 0, m)) for m in range(4)],
                                    "exchange string, asset string, currency string, ts timestamp")
    got = catalog_store_diff(catalog, candles).first()
    assert (got.store_minutes, got.both_minutes, got.store_only) == (4, 2, 2)
    assert got.catalog_minutes == (1_704_067_200_000 - 1_704_067_200) // 60 + 1
