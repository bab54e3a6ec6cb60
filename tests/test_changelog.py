"""The changelog table behind stream upserts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from barwise.streaming.changelog import compact, read_current, write_batch

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType())])


def test_latest_batch_wins_and_replay_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="barwise-log-")
    log = os.path.join(root, "log")
    write_batch(spark.createDataFrame([("a", 1.0), ("b", 2.0)], SCHEMA), log, 0)
    write_batch(spark.createDataFrame([("a", 5.0)], SCHEMA), log, 1)
    write_batch(spark.createDataFrame([("a", 5.0)], SCHEMA), log, 1)
    current = {r.k: r.v for r in read_current(spark, log, SCHEMA, ["k"]).collect()}
    assert current == {"a": 5.0, "b": 2.0}
    flat = compact(spark, log, SCHEMA, ["k"], os.path.join(root, "flat"))
    assert sorted((r.k, r.v) for r in flat.collect()) == [("a", 5.0), ("b", 2.0)]
