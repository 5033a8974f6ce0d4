WITH manifest AS (
  SELECT DISTINCT o.source_system, i.target_schema, i.source_database, o.source_table, o.target_table,
         list_filter(list_transform(string_split(o.primary_key, ','), lambda p: trim(p)), lambda p: p <> '') AS pk_list,
         o.load_type, o.incremental_key
  FROM (SELECT DISTINCT source_system, source_table, target_table, primary_key, load_type, incremental_key FROM feed_objects) o
  JOIN integrations i ON i.source_system = o.source_system
)
SELECT b.date, b.open, b.high, b.low, b.close, b.volume, b.dividends, b.stock_splits, b.exdividend, b.split_ratio, b.adj_close, b.source_table, b.lakehouse_load_ts, b.lakehouse_pk, b.source_system, m.target_schema AS namespace, m.target_table AS table_name
FROM bronze_bars b JOIN manifest m ON m.source_system = b.source_system AND m.source_table = b.source_table
