WITH latest AS (
  SELECT * FROM bronze_bars WHERE lakehouse_load_ts <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY source_system, lakehouse_pk ORDER BY lakehouse_load_ts DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, date DESC NULLS LAST, source_table DESC NULLS LAST, dividends DESC NULLS LAST, stock_splits DESC NULLS LAST, exdividend DESC NULLS LAST, split_ratio DESC NULLS LAST, adj_close DESC NULLS LAST) = 1
)
SELECT date, open, high, low, close, volume, dividends, stock_splits, exdividend, split_ratio, adj_close, source_table, lakehouse_load_ts, lakehouse_pk, source_system FROM latest
