SELECT source_system, lakehouse_pk, lakehouse_load_ts, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM bronze_bars GROUP BY ALL)
GROUP BY source_system, lakehouse_pk, lakehouse_load_ts
HAVING sum(n) > 1
