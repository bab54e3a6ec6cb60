-- Typed run bounds read as UTC timestamps and ISO text, with a flag for unreadable ones.
WITH r AS (
  SELECT run_id, date_start AS s0, date_end AS e0,
         regexp_replace(date_start, '^\s+|\s+$', '', 'g') AS s,
         regexp_replace(date_end, '^\s+|\s+$', '', 'g') AS e
  FROM runs
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2})?Z?')
         THEN try_strptime(regexp_replace(regexp_replace(s, 'Z$', ''), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS ds,
    CASE WHEN regexp_full_match(e, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2})?Z?')
         THEN try_strptime(regexp_replace(regexp_replace(e, 'Z$', ''), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS de
  FROM r
)
SELECT run_id, ds::TIMESTAMPTZ AS date_start, de::TIMESTAMPTZ AS date_end,
       strftime(ds, '%Y-%m-%dT%H:%M:%S') AS date_start_iso, strftime(de, '%Y-%m-%dT%H:%M:%S') AS date_end_iso,
       (s0 IS NOT NULL AND ds IS NULL) OR (e0 IS NOT NULL AND de IS NULL) AS bad_bounds
FROM p
