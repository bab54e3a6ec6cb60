"""barwise: market time series and trading-strategy analytics on Spark.

The package turns raw trade prints, one-minute candle exports, catalog
snapshots, backtest requests, backtest result documents and strategy advice
logs into clean tables, resampled candles, indicators, trades, equity curves
and reports, for many markets and runs at once.

Layout:

* ``sources``   -- declared schemas, table readers and writers, document parsers
* ``functions`` -- column-level helpers (dates, safe arithmetic, advice parsing)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- the named jobs, each a function of (spark, folder)
* ``streaming`` -- Structured Streaming versions of the live jobs
"""

__version__ = "0.1.0"
