SELECT table_name, column_name AS source_name,
       lower(regexp_replace(regexp_replace(column_name, '[-:?]+', '', 'g'), '[ /,;{}()\n\t=]+', '_', 'g')) AS clean_name
FROM (SELECT 'landed_history_a' AS table_name, column_name FROM (DESCRIBE landed_history_a)
      UNION ALL
      SELECT 'landed_history_b', column_name FROM (DESCRIBE landed_history_b))
