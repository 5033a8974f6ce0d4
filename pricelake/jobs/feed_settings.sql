WITH manifest AS (
  SELECT DISTINCT o.source_system, i.target_schema, i.source_database, o.source_table, o.target_table,
         list_filter(list_transform(string_split(o.primary_key, ','), lambda p: trim(p)), lambda p: p <> '') AS pk_list,
         o.load_type, o.incremental_key
  FROM (SELECT DISTINCT source_system, source_table, target_table, primary_key, load_type, incremental_key FROM feed_objects) o
  JOIN integrations i ON i.source_system = o.source_system
)
SELECT DISTINCT source_system, target_schema, source_database FROM manifest
