"""Streams equal their batch versions across micro-batches and restarts."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barwise.operators import ingest, resample
from barwise.plans import market, runs, streams
from barwise.sources.tables import read_stream
from barwise.streaming import advice, candles, strategies, trades
from tests.frames import diff_rows, rows_of


def _split(src: str, name: str, parts: int) -> tuple[str, list[str]]:
    """Cut a table into ``parts`` files in arrival order; returns the folder and file names."""
    table = pq.read_table(src)
    folder = tempfile.mkdtemp(prefix="barwise-stream-")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        files.append(os.path.join(folder, f"{name}-{i:03d}.parquet"))
        pq.write_table(table.slice(i * step, step), files[-1])
    return folder, files


def _staged(files: list[str], upto: int) -> str:
    folder = tempfile.mkdtemp(prefix="barwise-arrivals-")
    for f in files[:upto]:
        os.symlink(f, os.path.join(folder, os.path.basename(f)))
    return folder


def _arrive(folder: str, files: list[str]) -> None:
    for f in files:
        os.symlink(f, os.path.join(folder, os.path.basename(f)))


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 1, 0, 2]])
def test_stream_candles_equal_batch_in_any_order(spark, sf_dir, order):
    """Late prints count however late they come; half the files arrive after a restart."""
    source = os.path.join(sf_dir, "ticks.parquet")
    _, files = _split(source, "ticks", 4)
    files = [files[i] for i in order]
    inbox = _staged(files, 1)
    root = tempfile.mkdtemp(prefix="barwise-sc-")
    for arriving in ([], files[1:2], files[2:]):
        _arrive(inbox, arriving)
        candles.start_candle_stream(read_stream(spark, inbox, "ticks", max_files=1), root, f"{root}/ck").awaitTermination()
    got = candles.read_candles(spark, root).toPandas()
    clean = ingest.clean_ticks(spark.read.parquet(source))[0]
    want = resample.resample_ticks(clean, 1, ["exchange", "asset", "currency"]).toPandas()
    assert not diff_rows(rows_of(got), rows_of(want))


def test_streams_read_tables_stored_as_folders(spark, sf_dir, tmp_path):
    os.makedirs(tmp_path / "ticks.parquet")
    os.symlink(os.path.join(sf_dir, "ticks.parquet"), tmp_path / "ticks.parquet" / "part-0.parquet")
    got = streams.stream_candles(spark, str(tmp_path))
    assert got.agg(F.sum("trades")).first()[0] == market.clean_ticks(spark, sf_dir).count()


def test_stream_drawdown_equals_batch(spark, sf_dir):
    _, files = _split(os.path.join(sf_dir, "ticks.parquet"), "ticks", 3)
    inbox = _staged(files, 1)
    root = tempfile.mkdtemp(prefix="barwise-sd-")
    table, ck = f"{root}/table", f"{root}/ck"
    candles.start_drawdown_stream(read_stream(spark, inbox, "ticks", max_files=1), table, ck).awaitTermination()
    _arrive(inbox, files[1:])
    candles.start_drawdown_stream(read_stream(spark, inbox, "ticks", max_files=1), table, ck).awaitTermination()
    got = candles.read_drawdown(spark, table).toPandas()
    want = market.hourly_drawdown(spark, sf_dir).toPandas()
    assert not diff_rows(rows_of(got), rows_of(want))


def _batch_advice(spark, path: str, n: int = 5):
    """Brute force: accept candles later than every earlier valid candle (file order), then checksum."""
    import pandas as pd
    from decimal import ROUND_CEILING, Decimal
    from barwise.operators.ingest import candle_reason
    pdf = spark.read.parquet(path).where(candle_reason().isNull()).coalesce(1).toPandas()  # in file order
    out = []
    for key, g in pdf.groupby(["exchange", "asset", "currency"], sort=False):
        last, window, count = None, [], 0
        for r in g.itertuples(index=False):
            if last is not None and r.ts <= last:
                continue
            total = sum(Decimal(repr(float(v))) for v in (r.open, r.high, r.low, r.close, r.volume)) + Decimal(int(r.trades))
            window = (window + [total])[-n:]
            count += 1
            adv = None
            if count >= n:
                m = int(sum(window, Decimal(0)).to_integral_value(rounding=ROUND_CEILING)) % 3
                adv = {1: "long", 2: "short"}.get(m, "hold")
            out.append((*key, r.ts, int(r.candle_id), adv))
            last = r.ts
    return pd.DataFrame(out, columns=["exchange", "asset", "currency", "ts", "candle_id", "advice"])


def test_stream_advice_restart_equals_brute_force(spark, sf_dir):
    src = os.path.join(sf_dir, "candles.parquet")
    _, files = _split(src, "candles", 5)
    inbox = _staged(files, 2)
    root = tempfile.mkdtemp(prefix="barwise-sa-")
    table, ck = f"{root}/table", f"{root}/ck"
    advice.start_advice_stream(read_stream(spark, inbox, "candles", max_files=1), table, ck).awaitTermination()
    _arrive(inbox, files[2:])
    advice.start_advice_stream(read_stream(spark, inbox, "candles", max_files=1), table, ck).awaitTermination()
    got = spark.read.schema(advice.OUTPUT).parquet(table).toPandas()
    want = _batch_advice(spark, src)
    assert not diff_rows(rows_of(got), rows_of(want))
    assert not diff_rows(rows_of(streams.stream_advice_batch(spark, sf_dir).toPandas()), rows_of(want))


def test_stream_strategies_restart_equals_brute_force(spark, sf_dir):
    """Every strategy's advice equals a call on each full window of accepted candles, over a restart."""
    src = os.path.join(sf_dir, "candles.parquet")
    _, files = _split(src, "candles", 4)
    inbox = _staged(files, 2)
    root = tempfile.mkdtemp(prefix="barwise-ss-")

    def run():
        stream = read_stream(spark, inbox, "candles", max_files=1)
        strategies.start_strategy_stream(stream, market.SERVED, f"{root}/table", f"{root}/ck").awaitTermination()
        return spark.read.schema(strategies.OUTPUT).parquet(f"{root}/table")

    before = run().toPandas()
    _arrive(inbox, files[2:])
    got = run()
    checksum = got.where("strategy = 'dummy'").drop("strategy").toPandas()
    assert not diff_rows(rows_of(checksum), rows_of(_batch_advice(spark, src)))

    rows = spark.read.parquet(src).join(got.where("strategy = 'trend'").select("candle_id"), "candle_id", "left_semi")
    rows = rows.dropDuplicates(["candle_id"]).toPandas().sort_values("ts")
    want = {}
    for _, series in rows.groupby(["exchange", "asset", "currency"]):
        data = series[["open", "high", "low", "close", "volume", "trades"]].to_numpy(float)
        for name in ("trend", "breakout"):
            n = market.SERVED[name].window_size()
            for i, candle_id in enumerate(series["candle_id"]):
                want[name, candle_id] = market.SERVED[name].advice(data[i + 1 - n:i + 1]) if i + 1 >= n else None
    found = {(r.strategy, r.candle_id): r.advice for r in got.where("strategy <> 'dummy'").collect()}
    assert found == want and {"long", "short", "hold"} <= set(want.values())
    assert set(rows_of(before)) <= set(rows_of(got.toPandas()))  # later candles change no earlier advice


def test_stream_rejects_unknown_strategies(spark, sf_dir):
    with pytest.raises(KeyError, match="nobody"):
        strategies.live_strategy_advice(read_stream(spark, sf_dir, "candles"), market.SERVED, ["trend", "nobody"])


def test_only_later_candles_are_accepted():
    ts = np.array([3, 1, 3, 4, 4, 9, 5], "datetime64[ns]")
    assert strategies.accept_later(ts, None).tolist() == [True, False, False, True, False, True, False]
    assert strategies.accept_later(ts, np.datetime64(4, "ns")).tolist() == [False] * 5 + [True, False]


def test_stream_trades_equal_batch_in_any_order(spark, sf_dir):
    """Late prints revise trades; the last file arrives first and half of them after a restart."""
    _, files = _split(os.path.join(sf_dir, "ticks.parquet"), "ticks", 3)
    inbox = _staged(files[::-1], 1)
    root = tempfile.mkdtemp(prefix="barwise-st-")
    for arriving in ([], files[:2]):
        _arrive(inbox, arriving)
        stream = read_stream(spark, inbox, "ticks", max_files=1)
        trades.start_trade_stream(stream, runs.paper_trades, root, f"{root}/ck").awaitTermination()
    got = trades.read_trades(spark, root)
    want = runs.paper_trades(market.resample_ticks(spark, sf_dir), market.HOUR)
    assert not diff_rows(rows_of(got.toPandas()), rows_of(want.toPandas()))
    assert got.count() > 50


def test_late_prints_remove_trades(spark, tmp_path):
    """A market whose candles all agree in the end has no trades, although it had some before."""
    def prints(hours, price, first_id):
        rows = [(first_id + h, "x", "A", "B", h * 3600 + (first_id > 0), 0, price(h), 1.0) for h in hours]
        frame = spark.createDataFrame(rows, "tick_id long, exchange string, asset string, currency string, s long, seq long, price double, size double")
        return frame.selectExpr("tick_id", "exchange", "asset", "currency", "timestamp_seconds(s) ts", "seq", "price", "size",
                                "'buy' side", "timestamp_seconds(s) received_at")

    inbox, root = tmp_path / "ticks.parquet", str(tmp_path / "out")
    counts = []
    for rows in (prints(range(300), lambda h: 100.0 + 20 * (h // 30 % 2), 0), prints(range(300), lambda h: 50.0, 1000)):
        rows.coalesce(1).write.mode("append").parquet(str(inbox))
        stream = read_stream(spark, str(tmp_path), "ticks")
        trades.start_trade_stream(stream, runs.paper_trades, root, f"{root}/ck").awaitTermination()
        counts.append(trades.read_trades(spark, root).count())
    assert counts[0] > 2 and counts[1] == 0
