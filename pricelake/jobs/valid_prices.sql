SELECT date, open, high, low, close, volume, dividends, stock_splits, exdividend, split_ratio, adj_close, source_table, lakehouse_load_ts, lakehouse_pk, source_system FROM bronze_bars WHERE open IS NOT NULL AND NOT isnan(open) AND open <> 0 AND close IS NOT NULL AND NOT isnan(close) AND close <> 0
