-- Buy-and-hold return within each month from daily closes of clean prints.
WITH clean AS (
  SELECT DISTINCT ON (tick_id) *
  FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
    AND size IS NOT NULL AND NOT isnan(size) AND size > 0
), d AS (
  SELECT exchange, asset, currency, to_timestamp(floor(epoch(ts) / 86400) * 86400) AS ts,
         arg_max(price, (ts, seq, tick_id)) AS close
  FROM clean GROUP BY ALL
)
SELECT exchange, asset, currency, last_day(ts::DATE) AS month,
       arg_min(close, ts) AS fclose, arg_max(close, ts) AS lclose,
       (arg_max(close, ts) - arg_min(close, ts)) / nullif(arg_min(close, ts), 0) AS marketProfit
FROM d GROUP BY exchange, asset, currency, last_day(ts::DATE)
