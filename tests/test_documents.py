"""JSON catalog and candle documents."""

from __future__ import annotations

import datetime as dt

from barwise.operators import ranges, resample
from barwise.sources.documents import read_candle_documents, read_catalog_documents


def test_catalog_document(spark):
    # a made-up catalog listing: one market with two ranges, one with none
    doc = ('{"datasets": [{"exchange": "x", "asset": "AAA", "currency": "USD", "ranges": '
           '[{"from": 1706400000, "to": 1706572800}, {"from": 1706745600, "to": 1707091200}]}, '
           '{"exchange": "x", "asset": "BBB", "currency": "USD", "ranges": []}]}')
    docs = spark.createDataFrame([(1, dt.datetime(2024, 2, 5), doc)], "dataset_id long, scanned_at timestamp, body string")
    cat = read_catalog_documents(docs)
    assert cat.count() == 2
    rng = ranges.catalog_ranges(cat).orderBy("range_pos").collect()
    assert [(r.asset, r.range_pos) for r in rng] == [("AAA", 0), ("AAA", 1)]
    assert rng[0].range_from == dt.datetime(2024, 1, 28)


def test_candle_document_and_scan(spark):
    # made-up candles: three one-minute candles of one market
    doc = ('[{"start": 1706572800, "open": 1, "high": 2, "low": 1, "close": 2, "volume": 3, "vwp": 1.5, "trades": 2},'
           '{"start": 1706572860, "open": 2, "high": 4, "low": 2, "close": 3, "volume": 1, "vwp": 3, "trades": 1},'
           '{"start": 1706572920, "open": 3, "high": 3, "low": 0.5, "close": 1, "volume": 2, "vwp": 2, "trades": 1}]')
    docs = spark.createDataFrame([("x", "AAA", "USD", doc)], "exchange string, asset string, currency string, body string")
    c = read_candle_documents(docs)
    assert c.count() == 3
    out = resample.scan_candles(c, ("x", "AAA", "USD"), 60, "2024-01-30 00:00:00", "2024-01-30 00:02:00").collect()
    assert len(out) == 1
    r = out[0]
    assert (r.open, r.high, r.low, r.close, r.volume, r.trades) == (1.0, 4.0, 1.0, 3.0, 4.0, 3)
