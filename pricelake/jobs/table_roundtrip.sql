SELECT date, open, high, low, close, volume, dividends, stock_splits, exdividend, split_ratio, adj_close, source_table, lakehouse_load_ts, lakehouse_pk, source_system FROM bronze_bars
