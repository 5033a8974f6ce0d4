WITH hist AS (
  SELECT CAST(timezone(exchange_tz, date) AS DATE) AS date, CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, CAST(volume AS DOUBLE) AS volume,
         CASE WHEN isnan(dividends) THEN NULL ELSE dividends END AS dividends, CASE WHEN isnan(stock_splits) THEN NULL ELSE stock_splits END AS stock_splits,
         symbol AS source_table, 'feed_a' AS source_system
  FROM landed_history_a
  WHERE symbol IN (SELECT source_table FROM feed_objects WHERE source_system = 'feed_a')
)
SELECT * FROM hist
