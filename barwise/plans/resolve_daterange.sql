-- Runs with both bounds, missing ones filled from the market's first catalog range.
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
)
SELECT nb.run_id, nb.exchange, nb.asset, nb.currency,
       coalesce(nb.date_start, f.range_from) AS date_start, coalesce(nb.date_end, f.range_to) AS date_end,
       nb.date_start IS NULL AS start_imputed, nb.date_end IS NULL AS end_imputed
FROM nb LEFT JOIN first_rng f USING (exchange, asset, currency)
WHERE NOT nb.bad_bounds
  AND ((nb.date_start IS NOT NULL AND nb.date_end IS NOT NULL)
       OR EXISTS (SELECT 1 FROM rng WHERE rng.exchange = nb.exchange AND rng.asset = nb.asset AND rng.currency = nb.currency))
