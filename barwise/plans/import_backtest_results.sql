-- One report row per valid result document, start price from its earliest candle.
WITH d AS (SELECT DISTINCT ON (result_id) * FROM backtest_results),
v AS (
  SELECT * FROM d
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.stratCandles') = 'ARRAY'
), c AS (
  SELECT v.result_id, to_timestamp(CAST(x->>'start' AS DOUBLE)) AS ts, TRY_CAST(x->>'open' AS DOUBLE) AS open,
         TRY_CAST(x->>'high' AS DOUBLE) AS high, TRY_CAST(x->>'low' AS DOUBLE) AS low, TRY_CAST(x->>'close' AS DOUBLE) AS close
  FROM v, unnest(CAST(json_extract(body, '$.stratCandles') AS JSON[])) AS u(x)
), tr AS (
  SELECT v.result_id, (u.pos - 1)::INTEGER AS trade_pos, to_timestamp(CAST(x->>'date' AS DOUBLE)) AS ts,
         x->>'action' AS action, TRY_CAST(x->>'price' AS DOUBLE) AS price, TRY_CAST(x->>'amount' AS DOUBLE) AS amount,
         TRY_CAST(x->>'balance' AS DOUBLE) AS balance
  FROM v, unnest(CAST(coalesce(json_extract(body, '$.trades'), '[]') AS JSON[])) WITH ORDINALITY AS u(x, pos)
), rt AS (
  SELECT v.result_id, to_timestamp(CAST(x->>'entryAt' AS DOUBLE)) AS entryAt, to_timestamp(CAST(x->>'exitAt' AS DOUBLE)) AS exitAt,
         TRY_CAST(x->>'entryBalance' AS DOUBLE) AS entryBalance, TRY_CAST(x->>'exitBalance' AS DOUBLE) AS exitBalance
  FROM v, unnest(CAST(coalesce(json_extract(body, '$.roundtrips'), '[]') AS JSON[])) AS u(x)
), rep AS (
  SELECT v.result_id, v.run_id, v.exchange, v.asset, v.currency, v.candle_size,
         try_strptime(json_extract_string(body, '$.performanceReport.startTime'), '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS startTime,
         try_strptime(json_extract_string(body, '$.performanceReport.endTime'), '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS endTime,
         TRY_CAST(json_extract_string(body, '$.performanceReport.market') AS DOUBLE) AS market,
         TRY_CAST(json_extract_string(body, '$.performanceReport.balance') AS DOUBLE) AS balance,
         TRY_CAST(json_extract_string(body, '$.performanceReport.profit') AS DOUBLE) AS profit,
         TRY_CAST(json_extract_string(body, '$.performanceReport.relativeProfit') AS DOUBLE) AS relativeProfit,
         TRY_CAST(json_extract_string(body, '$.performanceReport.yearlyProfit') AS DOUBLE) AS yearlyProfit,
         TRY_CAST(json_extract_string(body, '$.performanceReport.relativeYearlyProfit') AS DOUBLE) AS relativeYearlyProfit,
         TRY_CAST(json_extract_string(body, '$.performanceReport.endPrice') AS DOUBLE) AS endPrice,
         TRY_CAST(json_extract_string(body, '$.performanceReport.trades') AS BIGINT) AS trades,
         TRY_CAST(json_extract_string(body, '$.performanceReport.startBalance') AS DOUBLE) AS startBalance,
         TRY_CAST(json_extract_string(body, '$.performanceReport.exposure') AS DOUBLE) AS exposure,
         TRY_CAST(json_extract_string(body, '$.performanceReport.sharpe') AS DOUBLE) AS sharpe,
         TRY_CAST(json_extract_string(body, '$.performanceReport.downside') AS DOUBLE) AS downside,
         TRY_CAST(json_extract_string(body, '$.performanceReport.alpha') AS DOUBLE) AS alpha
  FROM v
), sp AS (SELECT result_id, arg_min(close, ts) AS startPrice FROM c GROUP BY result_id)
SELECT rep.result_id, run_id, exchange, asset, currency, candle_size, startTime, endTime,
       CAST(epoch(endTime) - epoch(startTime) AS BIGINT) AS timespan, market, balance, profit, relativeProfit,
       yearlyProfit, relativeYearlyProfit, sp.startPrice, endPrice, trades, startBalance, exposure, sharpe, downside, alpha
FROM rep LEFT JOIN sp USING (result_id)
