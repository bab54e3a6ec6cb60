-- The checksum strategy as user code gives the native checksum advice, with no extras.
WITH clean AS (
  SELECT * FROM candles
  WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
    AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
    AND low <= least(open, close) AND high >= greatest(open, close)
    AND volume >= 0 AND NOT isnan(volume) AND trades >= 0
  QUALIFY row_number() OVER (PARTITION BY exchange, asset, currency, ts ORDER BY candle_id DESC) = 1
)
, t AS (
  SELECT exchange, asset, currency, ts,
         CAST(CAST(open AS VARCHAR) AS DECIMAL(32,14)) + CAST(CAST(high AS VARCHAR) AS DECIMAL(32,14))
         + CAST(CAST(low AS VARCHAR) AS DECIMAL(32,14)) + CAST(CAST(close AS VARCHAR) AS DECIMAL(32,14))
         + CAST(CAST(volume AS VARCHAR) AS DECIMAL(32,14)) + CAST(trades AS DECIMAL(20,0)) AS total
  FROM clean
), s AS (
  SELECT *, sum(total) OVER w AS wsum, row_number() OVER (PARTITION BY exchange, asset, currency ORDER BY ts) AS rn
  FROM t WINDOW w AS (PARTITION BY exchange, asset, currency ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT exchange, asset, currency, ts,
       CASE WHEN rn < 5 THEN NULL
            WHEN CAST(ceil(wsum) AS HUGEINT) % 3 = 1 THEN 'long'
            WHEN CAST(ceil(wsum) AS HUGEINT) % 3 = 2 THEN 'short' ELSE 'hold' END AS advice,
       CAST(NULL AS VARCHAR) AS extras
FROM s
