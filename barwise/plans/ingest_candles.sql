-- Valid candles, one per market and minute, the largest candle_id winning.
WITH valid AS (
  SELECT * FROM candles
  WHERE open > 0 AND high > 0 AND low > 0 AND close > 0
    AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
    AND low <= least(open, close) AND high >= greatest(open, close)
    AND volume >= 0 AND NOT isnan(volume) AND trades >= 0
)
SELECT candle_id, exchange, asset, currency, ts, open, high, low, close, volume, vwp, trades
FROM valid
QUALIFY row_number() OVER (PARTITION BY exchange, asset, currency, ts ORDER BY candle_id DESC) = 1
