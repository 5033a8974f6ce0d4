WITH keys AS (
  SELECT source_system, lakehouse_pk, count(DISTINCT lakehouse_load_ts) AS loads,
         count(DISTINCT CASE WHEN isnan(close) THEN NULL ELSE close END) AS distinct_closes
  FROM bronze_bars GROUP BY ALL
  HAVING count(DISTINCT CASE WHEN isnan(close) THEN NULL ELSE close END) >= 2
),
latest AS (
  SELECT * FROM bronze_bars
  QUALIFY row_number() OVER (PARTITION BY source_system, lakehouse_pk ORDER BY lakehouse_load_ts DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, date DESC NULLS LAST, source_table DESC NULLS LAST, dividends DESC NULLS LAST, stock_splits DESC NULLS LAST, exdividend DESC NULLS LAST, split_ratio DESC NULLS LAST, adj_close DESC NULLS LAST) = 1
),
first AS (
  SELECT * FROM bronze_bars
  QUALIFY row_number() OVER (PARTITION BY source_system, lakehouse_pk ORDER BY lakehouse_load_ts ASC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, date DESC NULLS LAST, source_table DESC NULLS LAST, dividends DESC NULLS LAST, stock_splits DESC NULLS LAST, exdividend DESC NULLS LAST, split_ratio DESC NULLS LAST, adj_close DESC NULLS LAST) = 1
)
SELECT k.source_system, k.lakehouse_pk, l.source_table, l.date, k.loads, f.close AS first_close,
       l.close AS latest_close, k.distinct_closes
FROM keys k JOIN latest l USING (source_system, lakehouse_pk) JOIN first f USING (source_system, lakehouse_pk)
