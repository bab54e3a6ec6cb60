-- Alternating buy and sell signals implied by each series' logged advice.
WITH d AS (SELECT DISTINCT ON (signal_id) * FROM advice_log),
p AS (
  SELECT *,
    CASE WHEN response IN ('long', 'short', 'hold') THEN response
         WHEN json_valid(response) AND json_type(response) = 'OBJECT'
         THEN coalesce(json_extract_string(response, '$.advice'), json_extract_string(response, '$.action')) END AS word
  FROM d
), clean AS (
  SELECT exchange, asset, currency, strategy, candle_size, ts, word AS advice FROM p
  WHERE word IN ('long', 'short', 'hold')
  QUALIFY row_number() OVER (PARTITION BY exchange, asset, currency, strategy, candle_size, ts
                             ORDER BY received_at DESC, signal_id DESC) = 1
), nx AS (
  SELECT *, lead(ts) OVER (PARTITION BY exchange, asset, currency, strategy, candle_size ORDER BY ts) AS next_ts FROM clean
), mv AS (
  SELECT *, lag(advice) OVER (PARTITION BY exchange, asset, currency, strategy, candle_size ORDER BY ts) AS prev
  FROM nx WHERE advice IN ('long', 'short')
)
SELECT exchange, asset, currency, strategy, candle_size, next_ts AS ts, ts AS advice_ts,
       CASE WHEN advice = 'long' THEN 'buy' ELSE 'sell' END AS action
FROM mv
WHERE (prev IS NULL OR prev <> advice) AND next_ts IS NOT NULL
