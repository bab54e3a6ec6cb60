-- Contiguous stretches of stored one-minute candles per market.
WITH clean AS (
  SELECT * FROM candles
  WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
    AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
    AND low <= least(open, close) AND high >= greatest(open, close)
    AND volume >= 0 AND NOT isnan(volume) AND trades >= 0
  QUALIFY row_number() OVER (PARTITION BY exchange, asset, currency, ts ORDER BY candle_id DESC) = 1
)
, g AS (
  SELECT exchange, asset, currency, ts,
         CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 60 THEN 1 ELSE 0 END AS gap
  FROM clean WINDOW w AS (PARTITION BY exchange, asset, currency ORDER BY ts)
), r AS (
  SELECT *, sum(gap) OVER (PARTITION BY exchange, asset, currency ORDER BY ts
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS range_pos
  FROM g
)
SELECT exchange, asset, currency, range_pos::INTEGER AS range_pos, min(ts) AS range_from,
       max(ts) + INTERVAL 1 MINUTE AS range_to, count(*) AS n_candles
FROM r GROUP BY exchange, asset, currency, range_pos
