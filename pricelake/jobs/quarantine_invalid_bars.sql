WITH latest AS (
  SELECT * FROM bronze_bars
  QUALIFY row_number() OVER (PARTITION BY source_system, lakehouse_pk ORDER BY lakehouse_load_ts DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, date DESC NULLS LAST, source_table DESC NULLS LAST, dividends DESC NULLS LAST, stock_splits DESC NULLS LAST, exdividend DESC NULLS LAST, split_ratio DESC NULLS LAST, adj_close DESC NULLS LAST) = 1
)
SELECT date, open, high, low, close, volume, dividends, stock_splits, exdividend, split_ratio, adj_close, source_table, lakehouse_load_ts, lakehouse_pk, source_system,
       list_filter([CASE WHEN open IS NULL OR isnan(open) THEN 'open_missing' END,
                    CASE WHEN open = 0 THEN 'open_zero' END,
                    CASE WHEN close IS NULL OR isnan(close) THEN 'close_missing' END,
                    CASE WHEN close = 0 THEN 'close_zero' END], lambda x: x IS NOT NULL) AS reasons
FROM latest WHERE NOT (open IS NOT NULL AND NOT isnan(open) AND open <> 0 AND close IS NOT NULL AND NOT isnan(close) AND close <> 0)
