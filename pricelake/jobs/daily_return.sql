SELECT source_system, lakehouse_pk, lakehouse_load_ts, CAST(round(CAST((close - open) / open * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS percentage_change_1d
FROM bronze_bars WHERE open IS NOT NULL AND NOT isnan(open) AND open <> 0 AND close IS NOT NULL AND NOT isnan(close) AND close <> 0
