-- Hourly close, relative price, running peak and drawdown per market from clean prints.
WITH clean AS (
  SELECT DISTINCT ON (tick_id) *
  FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
    AND size IS NOT NULL AND NOT isnan(size) AND size > 0
),
h AS (
  SELECT exchange, asset, currency, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS ts,
         arg_max(price, (ts, seq, tick_id)) AS close
  FROM clean GROUP BY ALL
),
p AS (
  SELECT *, close / nullif(first(close) OVER (PARTITION BY exchange, asset, currency ORDER BY ts), 0) AS marketP
  FROM h
),
m AS (
  SELECT *, max(marketP) OVER (PARTITION BY exchange, asset, currency ORDER BY ts
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS marketMax
  FROM p
)
SELECT exchange, asset, currency, ts, close, marketP, marketMax,
       marketP / nullif(marketMax, 0) - 1 + 0.0 AS marketDrawdown
FROM m
