-- Latest usable strategy answer per series and candle, with extras.
WITH d AS (SELECT DISTINCT ON (signal_id) * FROM advice_log),
p AS (
  SELECT *,
    CASE WHEN response IN ('long', 'short', 'hold') THEN response
         WHEN json_valid(response) AND json_type(response) = 'OBJECT'
         THEN coalesce(json_extract_string(response, '$.advice'), json_extract_string(response, '$.action')) END AS word,
    CASE WHEN response NOT IN ('long', 'short', 'hold') AND json_valid(response) AND json_type(response) = 'OBJECT'
         THEN list_filter(json_keys(response), lambda k: k NOT IN ('advice', 'action')) END AS rest
  FROM d
), u AS (
  SELECT *, CASE WHEN word IN ('long', 'short', 'hold') THEN word END AS advice FROM p
)
SELECT exchange, asset, currency, strategy, candle_size, ts, signal_id, received_at, advice,
       CASE WHEN len(rest) > 0 THEN
         '{' || array_to_string(list_transform(rest, lambda k: to_json(k)::VARCHAR || ':' || (json_extract(response, '$."' || k || '"'))::VARCHAR), ',') || '}'
       END AS extras
FROM u
WHERE advice IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY exchange, asset, currency, strategy, candle_size, ts
                           ORDER BY received_at DESC, signal_id DESC) = 1
