SELECT source_system, error_type, count(*) AS attempts, count(DISTINCT source_table) AS objects,
       count(DISTINCT source_table) FILTER (WHERE final) AS gave_up, min(attempted_at) AS first_at, max(attempted_at) AS last_at
FROM fetch_failures GROUP BY source_system, error_type
