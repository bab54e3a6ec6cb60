-- Clean one-minute candles rolled up to hourly candles.
WITH clean AS (
  SELECT * FROM candles
  WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
    AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
    AND low <= least(open, close) AND high >= greatest(open, close)
    AND volume >= 0 AND NOT isnan(volume) AND trades >= 0
  QUALIFY row_number() OVER (PARTITION BY exchange, asset, currency, ts ORDER BY candle_id DESC) = 1
)
, b AS (SELECT *, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS bucket FROM clean)
SELECT exchange, asset, currency, bucket AS ts,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       sum(volume) AS volume,
       sum(CASE WHEN vwp IS NOT NULL AND volume > 0 THEN vwp * volume END)
         / nullif(sum(CASE WHEN vwp IS NOT NULL AND volume > 0 THEN volume END), 0) AS vwp,
       sum(trades)::BIGINT AS trades
FROM b GROUP BY exchange, asset, currency, bucket
