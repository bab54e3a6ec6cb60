-- Minutes covered by each market's latest catalog snapshot, by the stored candles before it, or by both.
WITH clean AS (
  SELECT * FROM candles
  WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
    AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
    AND low <= least(open, close) AND high >= greatest(open, close)
    AND volume >= 0 AND NOT isnan(volume) AND trades >= 0
  QUALIFY row_number() OVER (PARTITION BY exchange, asset, currency, ts ORDER BY candle_id DESC) = 1
), snap AS (
  SELECT * FROM datasets
  QUALIFY row_number() OVER (PARTITION BY exchange, asset, currency ORDER BY scanned_at DESC, dataset_id DESC) = 1
), cat AS (
  SELECT DISTINCT s.exchange, s.asset, s.currency, m.m
  FROM snap s, unnest(s.ranges) AS u(r),
       range(CAST(ceil(u.r."from" / 60.0) AS BIGINT), CAST(floor(u.r."to" / 60.0) AS BIGINT) + 1) AS m(m)
  WHERE u.r."from" IS NOT NULL AND u.r."to" IS NOT NULL AND u.r."from" <= u.r."to"
), st AS (
  SELECT c.exchange, c.asset, c.currency, CAST(floor(epoch(c.ts) / 60) AS BIGINT) AS m
  FROM clean c JOIN snap s USING (exchange, asset, currency)
  WHERE c.ts < s.scanned_at
), counts AS (
  SELECT s.exchange, s.asset, s.currency, s.dataset_id, s.scanned_at,
         (SELECT count(*) FROM cat WHERE cat.exchange = s.exchange AND cat.asset = s.asset AND cat.currency = s.currency) AS catalog_minutes,
         (SELECT count(*) FROM st WHERE st.exchange = s.exchange AND st.asset = s.asset AND st.currency = s.currency) AS store_minutes,
         (SELECT count(*) FROM st JOIN cat USING (exchange, asset, currency, m)
           WHERE st.exchange = s.exchange AND st.asset = s.asset AND st.currency = s.currency) AS both_minutes
  FROM snap s
)
SELECT exchange, asset, currency, dataset_id, scanned_at, catalog_minutes, store_minutes, both_minutes,
       catalog_minutes - both_minutes AS catalog_only, store_minutes - both_minutes AS store_only
FROM counts
