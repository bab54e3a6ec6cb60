-- Hourly OHLCV candles with volume-weighted price from clean prints.
WITH clean AS (
  SELECT DISTINCT ON (tick_id) *
  FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
    AND size IS NOT NULL AND NOT isnan(size) AND size > 0
),
b AS (
  SELECT *, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS bucket FROM clean
)
SELECT exchange, asset, currency, bucket AS ts,
       arg_min(price, (ts, seq, tick_id)) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, (ts, seq, tick_id)) AS close,
       sum(size) AS volume,
       sum(price * size) / nullif(sum(size), 0) AS vwp,
       count(*) AS trades
FROM b
GROUP BY exchange, asset, currency, bucket
