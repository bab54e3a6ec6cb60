-- Valid, distinct prints with the side normalised.
SELECT DISTINCT ON (tick_id)
       tick_id, exchange, asset, currency, ts, seq, price, size,
       CASE WHEN lower(trim(side)) IN ('buy', 'sell') THEN lower(trim(side)) END AS side,
       received_at
FROM ticks
WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
  AND size IS NOT NULL AND NOT isnan(size) AND size > 0
