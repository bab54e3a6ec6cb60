"""A store loaded in several rounds holds what one load of all files gives."""

from __future__ import annotations

import os
import shutil

from barwise.operators import ranges
from barwise.plans import market, runs, store
from barwise.sources.tables import SCHEMAS, read_table


def parts(spark, folder, to, rounds):
    """Each table of ``folder`` dealt into ``rounds`` files, with every row of the first repeated in the last."""
    for name in store.RULES:
        table = read_table(spark, folder, name).select(*SCHEMAS[name].fieldNames())
        dealt = table.randomSplit([1.0] * rounds, seed=3)
        dealt[-1] = dealt[-1].unionByName(dealt[0])
        for k, part in enumerate(dealt):
            part.coalesce(1).write.parquet(f"{to}/{k}/{name}")


def deliver(source, to):
    for name in store.RULES:
        os.makedirs(f"{to}/{name}.parquet", exist_ok=True)
        for file in os.listdir(f"{source}/{name}"):
            if file.endswith(".parquet"):
                shutil.copy(f"{source}/{name}/{file}", f"{to}/{name}.parquet/{file}")


def test_rounds_in_any_order_agree(spark, small_dir, tmp_path):
    parts(spark, small_dir, tmp_path / "parts", 2)
    seen = []
    for order in ((0, 1), (1, 0)):
        raw, kept = str(tmp_path / f"raw{order[0]}"), str(tmp_path / f"store{order[0]}")
        for k in order:
            deliver(tmp_path / "parts" / str(k), raw)
            counts = store.refresh_store(spark, raw, kept).collect()
        seen.append({r.source_table: r for r in counts})
    assert store.refresh_store(spark, raw, kept).collect() == counts  # nothing new
    assert seen[0] == seen[1]
    for name, r in seen[0].items():
        assert r.rows_read == read_table(spark, raw, name).count() == r.repeats + r.quarantined + r.superseded + r.kept
        assert r.repeats > 0 and r.kept > 0

    for name in ("ticks", "candles", "advice_log"):
        stored, cleaned = store.clean_table(spark, kept, name), store.RULES[name].clean(read_table(spark, small_dir, name))[0]
        assert stored.count() == seen[0][name].kept
        assert stored.exceptAll(cleaned.select(*stored.columns)).isEmpty()
    assert market.discover_ranges(spark, kept).exceptAll(market.discover_ranges(spark, small_dir)).isEmpty()
    assert market.resample_ticks(spark, kept).count() == market.resample_ticks(spark, small_dir).count()
    from_store = runs.Backtests(spark, small_dir, kept)
    assert from_store.pulled.count() == runs.pull_candles(spark, small_dir).count()
    assert from_store.ranges.exceptAll(ranges.catalog_ranges(read_table(spark, small_dir, "datasets"))).isEmpty()


def test_empty_tables_count_zero(spark, tmp_path):
    for name in store.RULES:
        spark.createDataFrame([], SCHEMAS[name]).coalesce(1).write.parquet(f"{tmp_path}/raw/{name}.parquet")
    rows = store.refresh_store(spark, f"{tmp_path}/raw", f"{tmp_path}/store").collect()
    assert [tuple(r) for r in rows] == [(name, 0, 0, 0, 0, 0) for name in store.RULES]
