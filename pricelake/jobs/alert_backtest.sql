WITH latest AS (
  SELECT * FROM bronze_bars
  QUALIFY row_number() OVER (PARTITION BY source_system, lakehouse_pk ORDER BY lakehouse_load_ts DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, date DESC NULLS LAST, source_table DESC NULLS LAST, dividends DESC NULLS LAST, stock_splits DESC NULLS LAST, exdividend DESC NULLS LAST, split_ratio DESC NULLS LAST, adj_close DESC NULLS LAST) = 1
),
valid AS (
  SELECT *, CAST(round(CAST((close - open) / open * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS percentage_change_1d FROM latest WHERE open IS NOT NULL AND NOT isnan(open) AND open <> 0 AND close IS NOT NULL AND NOT isnan(close) AND close <> 0
),
placed AS (
  SELECT source_table AS stock_name, date, close, percentage_change_1d AS c1, row_number() OVER w AS place,
         lag(close, 10) OVER w AS p10, lag(close, 30) OVER w AS p30, lead(close, 10) OVER w AS later
  FROM valid WINDOW w AS (PARTITION BY source_table ORDER BY date, source_system, lakehouse_pk)
),
judged AS (
  SELECT *, round(CAST((close - p10) / p10 * 100 AS DECIMAL(38,9)), 2) AS c10, round(CAST((close - p30) / p30 * 100 AS DECIMAL(38,9)), 2) AS c30,
         (later - close) / close * 100 AS change
  FROM placed WHERE place > 40
),
hits AS (
  SELECT '1-day positive' AS rule, 1 AS side, * FROM judged WHERE c1 > 1.5
  UNION ALL SELECT '1-day negative', -1, * FROM judged WHERE c1 < -1.5
  UNION ALL SELECT '10-day positive', 1, * FROM judged WHERE c10 > 10
  UNION ALL SELECT '10-day negative', -1, * FROM judged WHERE c10 < -10
  UNION ALL SELECT '30-day positive', 1, * FROM judged WHERE c30 > 15
  UNION ALL SELECT '30-day negative', -1, * FROM judged WHERE c30 < -15
)
SELECT rule, year(date) AS year, count(*) AS alerts, count(DISTINCT stock_name) AS stocks, count(later) AS followed,
       count(*) FILTER (WHERE change * side > 0) AS continued, CAST(round(CAST(avg(change) AS DECIMAL(38,9)), 4) AS DOUBLE) AS avg_change_next_10d
FROM hits GROUP BY ALL
