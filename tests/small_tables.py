"""Small tables, made up for the tests, in the layout that the jobs read."""

from __future__ import annotations

import datetime as dt
import json

from barwise.sources.tables import SCHEMAS, table_path

START = 1_704_067_200  # 2024-01-01 00:00 UTC
MARKET = {"exchange": "x", "asset": "A", "currency": "B"}


def at(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(START + seconds, dt.timezone.utc)


def write_tables(spark, folder, **tables) -> str:
    """Write rows (dicts; missing fields are null) as ``<folder>/<name>.parquet``."""
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        frame = spark.createDataFrame([tuple(row.get(f) for f in schema.fieldNames()) for row in rows], schema)
        frame.coalesce(1).write.mode("overwrite").parquet(table_path(str(folder), name))
    return str(folder)


def result(result_id: int, closes=(), updates=(), trades=(), roundtrips=(), market=MARKET, **report) -> dict:
    """A result row whose document has hourly candles; times are given in hours."""
    when = lambda hour: START + 3600 * hour
    body = {
        "stratCandles": [{"start": when(i), "open": c, "high": c, "low": c, "close": c} for i, c in enumerate(closes)],
        "stratUpdates": [{"date": when(i), "indicators": values} for i, values in updates],
        "trades": [dict(zip(("date", "action", "price", "amount", "balance"), (when(t[0]), *t[1:]))) for t in trades],
        "roundtrips": [{"entryAt": when(a), "exitAt": when(b), "entryBalance": x, "exitBalance": y} for a, b, x, y in roundtrips],
        "performanceReport": {"startBalance": 100.0, **report}}
    return {"result_id": result_id, "run_id": 10 * result_id, "candle_size": 60, "received_at": at(0), "body": json.dumps(body), **market}
