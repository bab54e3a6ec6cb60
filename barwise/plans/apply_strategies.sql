-- Every registered checksum strategy, each with its window, on hourly candles.
WITH clean AS (
  SELECT * FROM candles
  WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
    AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
    AND low <= least(open, close) AND high >= greatest(open, close)
    AND volume >= 0 AND NOT isnan(volume) AND trades >= 0
  QUALIFY row_number() OVER (PARTITION BY exchange, asset, currency, ts ORDER BY candle_id DESC) = 1
)
, b AS (SELECT *, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS bucket FROM clean)
, h AS (
  SELECT exchange, asset, currency, bucket AS ts,
         arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
         sum(volume) AS volume, sum(trades)::BIGINT AS trades
  FROM b GROUP BY exchange, asset, currency, bucket
), t AS (
  SELECT exchange, asset, currency, ts,
         CAST(CAST(open AS VARCHAR) AS DECIMAL(32,14)) + CAST(CAST(high AS VARCHAR) AS DECIMAL(32,14))
         + CAST(CAST(low AS VARCHAR) AS DECIMAL(32,14)) + CAST(CAST(close AS VARCHAR) AS DECIMAL(32,14))
         + CAST(CAST(volume AS VARCHAR) AS DECIMAL(32,14)) + CAST(trades AS DECIMAL(20,0)) AS total,
         row_number() OVER (PARTITION BY exchange, asset, currency ORDER BY ts) AS rn
  FROM h
), s AS (
  SELECT st.name AS strategy, st.window_size, st.protocol_version, t.*,
         (SELECT sum(t2.total) FROM t t2 WHERE t2.exchange = t.exchange AND t2.asset = t.asset
            AND t2.currency = t.currency AND t2.rn BETWEEN t.rn - st.window_size + 1 AND t.rn) AS wsum
  FROM t, strategies st
  WHERE st.kind = 'checksum' AND st.window_size >= 1
)
SELECT strategy, window_size, protocol_version, exchange, asset, currency, ts,
       CASE WHEN rn < window_size THEN NULL
            WHEN CAST(ceil(wsum) AS HUGEINT) % 3 = 1 THEN 'long'
            WHEN CAST(ceil(wsum) AS HUGEINT) % 3 = 2 THEN 'short' ELSE 'hold' END AS advice
FROM s
