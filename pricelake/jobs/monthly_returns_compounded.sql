WITH latest AS (
  SELECT * FROM bronze_bars
  QUALIFY row_number() OVER (PARTITION BY source_system, lakehouse_pk ORDER BY lakehouse_load_ts DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, date DESC NULLS LAST, source_table DESC NULLS LAST, dividends DESC NULLS LAST, stock_splits DESC NULLS LAST, exdividend DESC NULLS LAST, split_ratio DESC NULLS LAST, adj_close DESC NULLS LAST) = 1
),
valid AS (
  SELECT *, CAST(round(CAST((close - open) / open * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS percentage_change_1d FROM latest WHERE open IS NOT NULL AND NOT isnan(open) AND open <> 0 AND close IS NOT NULL AND NOT isnan(close) AND close <> 0
),
months AS (
  SELECT source_system, source_table AS stock_name, year(date) AS year, month(date) AS month,
         last(close ORDER BY date, lakehouse_pk) AS last_close, CAST(round(CAST(avg(percentage_change_1d) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_percentage_change_1d
  FROM valid GROUP BY ALL
),
based AS (SELECT *, lag(last_close) OVER (PARTITION BY source_system, stock_name ORDER BY year, month) AS base_close FROM months)
SELECT source_system, stock_name, year, month, base_close, last_close,
       CAST(round(CAST((last_close - base_close) / base_close * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS compounded_return, avg_percentage_change_1d
FROM based
