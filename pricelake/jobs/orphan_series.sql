WITH c AS (SELECT DISTINCT source_system, source_table FROM feed_objects),
b AS (SELECT source_system, source_table, count(*) AS n FROM bronze_bars GROUP BY ALL)
SELECT source_system, source_table, 'no_bars' AS kind, CAST(0 AS BIGINT) AS bronze_rows FROM c
WHERE (source_system, source_table) NOT IN (SELECT source_system, source_table FROM b)
UNION ALL
SELECT source_system, source_table, 'unconfigured', n FROM b
WHERE (source_system, source_table) NOT IN (SELECT source_system, source_table FROM c)
