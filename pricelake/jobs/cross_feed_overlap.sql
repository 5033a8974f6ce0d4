WITH s AS (
  SELECT source_system, source_table FROM feed_objects UNION SELECT source_system, source_table FROM bronze_bars
),
f AS (SELECT source_table, list_sort(list(source_system)) AS feeds FROM s GROUP BY source_table HAVING count(*) >= 2),
n AS (SELECT source_table, count(*) AS bronze_rows FROM bronze_bars GROUP BY source_table)
SELECT f.source_table, f.feeds, coalesce(n.bronze_rows, 0) AS bronze_rows FROM f LEFT JOIN n USING (source_table)
