WITH latest AS (
  SELECT * FROM bronze_bars
  QUALIFY row_number() OVER (PARTITION BY source_system, lakehouse_pk ORDER BY lakehouse_load_ts DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, date DESC NULLS LAST, source_table DESC NULLS LAST, dividends DESC NULLS LAST, stock_splits DESC NULLS LAST, exdividend DESC NULLS LAST, split_ratio DESC NULLS LAST, adj_close DESC NULLS LAST) = 1
),
valid AS (
  SELECT *, CAST(round(CAST((close - open) / open * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS percentage_change_1d FROM latest WHERE open IS NOT NULL AND NOT isnan(open) AND open <> 0 AND close IS NOT NULL AND NOT isnan(close) AND close <> 0
),
pairs AS (
  SELECT s.source_system, s.source_table, year(s.date) AS year, s.percentage_change_1d AS own, b.percentage_change_1d AS market
  FROM valid s JOIN valid b ON s.date = b.date AND b.source_system = 'feed_a' AND b.source_table = 'ZXI'
)
SELECT source_system, source_table, year, count(*) AS days,
       CASE WHEN min(market) < max(market) THEN CAST(round(CAST(covar_pop(own, market) / var_pop(market) AS DECIMAL(38,9)), 4) AS DOUBLE) END AS beta,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN CAST(round(CAST(corr(own, market) AS DECIMAL(38,9)), 4) AS DOUBLE) END AS correlation
FROM pairs GROUP BY ALL
