-- Clean prints of the markets that runs request.
SELECT DISTINCT ON (tick_id)
       tick_id, exchange, asset, currency, ts, seq, price, size,
       CASE WHEN lower(trim(side)) IN ('buy', 'sell') THEN lower(trim(side)) END AS side,
       received_at
FROM ticks t
WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
  AND size IS NOT NULL AND NOT isnan(size) AND size > 0
  AND EXISTS (SELECT 1 FROM runs r WHERE r.exchange = t.exchange AND r.asset = t.asset AND r.currency = t.currency)
