-- Checksum advice on each checksum run's candles, window from the registry.
WITH r AS (
  SELECT *, regexp_replace(date_start, '^\s+|\s+$', '', 'g') AS s, regexp_replace(date_end, '^\s+|\s+$', '', 'g') AS e
  FROM runs
), n AS (
  SELECT * EXCLUDE (date_start, date_end, s, e),
    date_start AS s0, date_end AS e0,
    (CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2})?Z?')
         THEN try_strptime(regexp_replace(regexp_replace(s, 'Z$', ''), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END)::TIMESTAMPTZ AS date_start,
    (CASE WHEN regexp_full_match(e, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2})?Z?')
         THEN try_strptime(regexp_replace(regexp_replace(e, 'Z$', ''), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END)::TIMESTAMPTZ AS date_end
  FROM r
), nb AS (
  SELECT *, (s0 IS NOT NULL AND date_start IS NULL) OR (e0 IS NOT NULL AND date_end IS NULL) AS bad_bounds FROM n
), rng AS (
  SELECT d.dataset_id, u.range_pos::INTEGER - 1 AS range_pos, d.scanned_at, d.exchange, d.asset, d.currency,
         to_timestamp(u.r."from") AS range_from, to_timestamp(u.r."to") AS range_to
  FROM datasets d, unnest(d.ranges) WITH ORDINALITY AS u(r, range_pos)
), first_rng AS (
  SELECT exchange, asset, currency, arg_min(range_from, (dataset_id, range_pos)) AS range_from,
         arg_min(range_to, (dataset_id, range_pos)) AS range_to
  FROM rng GROUP BY ALL
), clean AS (
  SELECT * FROM candles
  WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
    AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
    AND low <= least(open, close) AND high >= greatest(open, close)
    AND volume >= 0 AND NOT isnan(volume) AND trades >= 0
  QUALIFY row_number() OVER (PARTITION BY exchange, asset, currency, ts ORDER BY candle_id DESC) = 1
), resolved AS (
  SELECT nb.run_id, nb.exchange, nb.asset, nb.currency, nb.candle_size,
         coalesce(nb.date_start, f.range_from) AS date_start, coalesce(nb.date_end, f.range_to) AS date_end
  FROM nb LEFT JOIN first_rng f USING (exchange, asset, currency)
  WHERE NOT nb.bad_bounds
    AND ((nb.date_start IS NOT NULL AND nb.date_end IS NOT NULL)
         OR EXISTS (SELECT 1 FROM rng WHERE rng.exchange = nb.exchange AND rng.asset = nb.asset AND rng.currency = nb.currency))
), pulled AS (
  SELECT r.run_id, to_timestamp(floor(epoch(c.ts) / (60 * r.candle_size)) * (60 * r.candle_size)) AS ts,
         arg_min(c.open, c.ts) AS open, max(c.high) AS high, min(c.low) AS low, arg_max(c.close, c.ts) AS close,
         sum(c.volume) AS volume, sum(c.trades)::BIGINT AS trades
  FROM resolved r JOIN clean c USING (exchange, asset, currency)
  WHERE c.ts >= r.date_start AND c.ts < r.date_end
  GROUP BY 1, 2
), t AS (
  SELECT p.run_id, p.ts, ru.strategy, st.window_size,
         CAST(CAST(open AS VARCHAR) AS DECIMAL(32,14)) + CAST(CAST(high AS VARCHAR) AS DECIMAL(32,14))
         + CAST(CAST(low AS VARCHAR) AS DECIMAL(32,14)) + CAST(CAST(close AS VARCHAR) AS DECIMAL(32,14))
         + CAST(CAST(volume AS VARCHAR) AS DECIMAL(32,14)) + CAST(p.trades AS DECIMAL(20,0)) AS total,
         row_number() OVER (PARTITION BY p.run_id ORDER BY p.ts) AS rn
  FROM pulled p JOIN runs ru USING (run_id) JOIN strategies st ON st.name = ru.strategy
  WHERE st.kind = 'checksum' AND st.window_size >= 1
), s AS (
  SELECT t.*, (SELECT sum(t2.total) FROM t t2 WHERE t2.run_id = t.run_id AND t2.rn BETWEEN t.rn - t.window_size + 1 AND t.rn) AS wsum
  FROM t
)
SELECT run_id, ts, strategy, window_size,
       CASE WHEN rn < window_size THEN NULL
            WHEN CAST(ceil(wsum) AS HUGEINT) % 3 = 1 THEN 'long'
            WHEN CAST(ceil(wsum) AS HUGEINT) % 3 = 2 THEN 'short' ELSE 'hold' END AS advice
FROM s
