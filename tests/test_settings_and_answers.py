"""Settings and answers as JSON: only whole, well-formed objects count."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from barwise.functions.advice import read_responses
from barwise.functions.json import json_object
from barwise.operators import indicators, strategies
from barwise.plans import imported, market
from barwise.sources import results

# Made-up texts, many of them broken on purpose.
BROKEN = ['{"advice":"long"} xyz', "{'advice':'long'}", '{"advice":"long"', '{"advice":"long"}, "end"', "[1]", '"long"',
          "1", "", "null", None, '{"advice":"long"},{"advice":"long"}', '{"advice":"long"},"end",null']


def test_only_whole_objects_are_objects(spark):
    texts = [*BROKEN, '{"a": 1}', ' {} ', '{"advice":"end"}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert {r.i for r in df.where(json_object("t").isNotNull()).collect()} == set(range(len(BROKEN), len(texts)))


def test_answers(spark):
    good = {"long": ("long", None), '{"advice":null,"action":"short"}': ("short", None),
            '{"advice":"hold","why":[1,{"x":true}]}': ("hold", {"why": [1, {"x": True}]}), '{"advice":"LONG"}': (None, None)}
    df = spark.createDataFrame([(t,) for t in [*BROKEN, *good]], "t string")
    got = {r.t: (r.advice, r.extras and json.loads(r.extras)) for r in read_responses(df, "t").collect()}
    assert got == {t: (None, None) for t in BROKEN} | good


@pytest.mark.parametrize("value,span", [("1e12", 1e12), ("true", 10), ('"12"', 12), ("0", 10), ("2.5", 10), ("null", 10)])
def test_macd_settings(spark, value, span):
    df = spark.createDataFrame([(f'{{"short": {value}}}',), ('{"short": 5} x',)], "params string")
    got = [r[0] for r in df.select(indicators.macd_params()[0]).collect()]
    assert got == [span, 10]


def test_threshold_needs_persistence(spark):
    hist = [0.1, 0.1, 0.0, 0.1, 0.1, 0.1, -0.1, -0.1, -0.1, None, -0.1]
    df = spark.createDataFrame([(1, i, h, 0.05, -0.05, 3.0) for i, h in enumerate(hist)],
                               "run_id long, ts int, hist double, up double, down double, persistence double")
    got = [r.advice for r in indicators.threshold_signal(df).orderBy("ts").collect()]
    want = []
    for i in range(len(hist)):
        last = hist[max(0, i - 2):i + 1]
        full = len(last) == 3 and None not in last
        want.append("long" if full and min(last) > 0.05 else "short" if full and max(last) < -0.05 else "hold")
    assert got == want


def _body(**sections):
    candles = [{"start": 60 * i, "open": 1, "high": 2, "low": 1, "close": 1 + i / 10} for i in range(2)]
    return json.dumps({"stratCandles": candles, **sections})


def _results(spark, bodies):
    rows = [(i, i, "x", "A", "B", 1, b) for i, b in enumerate(bodies)]
    return (spark.createDataFrame(rows, "result_id long, run_id long, exchange string, asset string, currency string, "
                                        "candle_size int, body string")
            .withColumn("received_at", F.current_timestamp()))


def test_result_bodies(spark):
    trade = {"date": 0, "action": "buy", "price": 1, "amount": 2, "balance": 0}
    bodies = [_body(trades=[trade]), _body(trades={"a": 1}), _body(stratUpdates=3), _body() + " x", _body()[:-3],
              _body().replace('"', "'"), "{}", '{"stratCandles": 1}']
    got = {r.result_id: r for r in results.parse_documents(_results(spark, bodies)).collect()}
    assert [got[i].reason for i in range(8)] == [None] * 3 + ["not a JSON object"] * 3 + ["no stratCandles array"] * 2
    assert len(got[0].doc.trades) == 1 and got[1].doc.trades is None and len(got[1].doc.stratCandles) == 2


def test_round_trips_at_one_time_repeat_no_equity_rows(spark, tmp_path):
    trip = {"entryAt": 0, "exitAt": 60, "entryBalance": 1, "exitBalance": 2}
    _results(spark, [_body(roundtrips=[trip, trip], performanceReport={"startBalance": 1})]).write.parquet(
        str(tmp_path / "backtest_results.parquet"))
    for job in (imported.position_profit, imported.mark_to_market, imported.relative_performance,
                imported.running_peak, imported.drawdown):
        assert job(spark, str(tmp_path)).count() == 2


def test_export_replaces_only_its_own_results(spark, tmp_path):
    first = spark.createDataFrame([(1, 1, "x", "A"), (1, 2, "x", "A"), (2, 1, "x", "A"), (3, 1, "x", "B")],
                                  "result_id long, month int, exchange string, asset string")
    path = str(tmp_path / "monthly")
    imported.replace_results(first, first.select("result_id", "exchange", "asset").distinct(), path)
    again = first.where("result_id = 1 and month = 1").withColumn("month", F.lit(7))
    imported.replace_results(again, again.select("result_id", "exchange", "asset"), path)
    got = sorted((r.result_id, r.month, r.asset) for r in spark.read.parquet(path).collect())
    assert got == [(1, 7, "A"), (2, 1, "A"), (3, 1, "B")]
    assert [p.name for p in (tmp_path / "monthly" / "exchange=x" / "asset=A").glob("*=*")] == []


def _candles(spark, n):
    rows = [("x", i, 1.0 + i % 7, 2.0 + i % 5, 1.0, 1.5 + i % 3, 3.0, i) for i in range(n)]
    return (spark.createDataFrame(rows, "market string, i int, open double, high double, low double, close double, "
                                        "volume double, trades long").withColumn("ts", F.timestamp_seconds("i")))


@pytest.mark.parametrize("window", [1, 5, 9])
def test_windows_may_exceed_blocks(spark, window):
    strategy = strategies.ChecksumStrategy(window)
    candles = _candles(spark, 40)
    whole, cut = (strategies.apply_strategy(candles, strategy, ["market"], block_rows=b) for b in (1000, 4))
    assert sorted(cut.select("ts", "advice").collect()) == sorted(whole.select("ts", "advice").collect())
    assert cut.where("advice is not null").count() == 40 - window + 1


def test_named_strategies(spark, sf_dir):
    rows = market.named_strategy_advice(spark, sf_dir)
    counts = {r.strategy: r["count"] for r in rows.groupBy("strategy").count().collect()}
    assert len(counts) == 3 and len(set(counts.values())) == 1
    closes = [1.0, 2.0, 3.0, 2.5]
    window = [[c, c + 0.5, c - 0.5, c, 1, 1] for c in closes]
    import numpy as np
    assert strategies.TrendStrategy(4).advice(np.array(window)) == "long"
    assert strategies.BreakoutStrategy(4).advice(np.array(window)) == "hold"
    assert strategies.BreakoutStrategy(3).advice(np.array(window[:3])) == "long"
