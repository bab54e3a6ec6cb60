"""Laws of the ingest and export jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from barwise.operators import ingest
from barwise.plans import imported
from barwise.sources.tables import read_table


def test_candle_upsert_is_idempotent_and_order_free(spark, sf_dir):
    raw = read_table(spark, sf_dir, "candles")
    clean = ingest.clean_candles(raw)[0]
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    split = ingest.upsert_candles(ingest.clean_candles(second)[0], ingest.clean_candles(first)[0])
    twice = ingest.upsert_candles(clean, clean)
    for other in (split, twice):
        assert clean.exceptAll(other).count() == 0 and other.exceptAll(clean).count() == 0


def test_every_tick_is_clean_or_quarantined(spark, sf_dir):
    raw = read_table(spark, sf_dir, "ticks")
    clean, bad = ingest.clean_ticks(raw)
    ids = raw.select("tick_id").distinct()
    c, q = clean.select("tick_id"), bad.select("tick_id")
    assert c.count() == c.distinct().count()
    assert c.join(q, "tick_id").count() == 0
    assert c.unionByName(q).distinct().count() == ids.count()
    assert clean.where(~F.col("side").isin("buy", "sell") & F.col("side").isNotNull()).count() == 0


def test_export_rerun_replaces_rows(spark, sf_dir):
    imp = imported.ImportedResults(spark, sf_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="barwise-export-"), "out")
    imported.export_tables(imp, out)
    paths = imported.export_tables(imp, out)
    back = imported.read_export(spark, paths["report"], imp.reports.schema, imp.reports.columns)
    assert back.count() == imp.reports.count()
    assert back.exceptAll(imp.reports).count() == 0
    joint = spark.read.parquet(paths["joint"])
    assert joint.count() == imp.joint().count()
