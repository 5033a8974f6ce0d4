WITH runs AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2025-07-02', TIMESTAMP '2026-07-01', INTERVAL 1 DAY)) AS TIMESTAMPTZ) AS run_at
),
latest AS (
  SELECT run_at, b.* FROM runs JOIN bronze_bars b ON lakehouse_load_ts <= run_at
  QUALIFY row_number() OVER (PARTITION BY run_at, source_system, lakehouse_pk ORDER BY lakehouse_load_ts DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, date DESC NULLS LAST, source_table DESC NULLS LAST) = 1
),
conf AS (
  SELECT run_at, source_table AS stock_name, date, source_system, close, CAST(round(CAST((close - open) / open * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS percentage_change_1d
  FROM latest WHERE open IS NOT NULL AND NOT isnan(open) AND open <> 0 AND close IS NOT NULL AND NOT isnan(close) AND close <> 0
),
m0 AS (
  SELECT *, lag(close, 10) OVER (PARTITION BY run_at, stock_name ORDER BY date, source_system) AS prev_close_10d FROM conf
),
m1 AS (
  SELECT *, lag(close, 30) OVER (PARTITION BY run_at, stock_name ORDER BY date, source_system) AS prev_close_30d FROM m0 WHERE prev_close_10d IS NOT NULL
),
mv AS (
  SELECT run_at, stock_name, percentage_change_1d,
         CAST(round(CAST((close - prev_close_10d) / prev_close_10d * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS percentage_change_10d,
         CAST(round(CAST((close - prev_close_30d) / prev_close_30d * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS percentage_change_30d
  FROM m1 WHERE prev_close_30d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_at, stock_name ORDER BY date DESC, source_system DESC) = 1
),
lab AS (
  SELECT *, list_filter([
      CASE WHEN percentage_change_1d > 1.5 THEN '1-day positive (' || regexp_replace(printf('%.2f', percentage_change_1d), '(\.\d)0$', '\1') || ')' END,
      CASE WHEN percentage_change_10d > 10 THEN '10-day positive (' || regexp_replace(printf('%.2f', percentage_change_10d), '(\.\d)0$', '\1') || ')' END,
      CASE WHEN percentage_change_30d > 15 THEN '30-day positive (' || regexp_replace(printf('%.2f', percentage_change_30d), '(\.\d)0$', '\1') || ')' END,
      CASE WHEN percentage_change_1d < -1.5 THEN '1-day negative (' || regexp_replace(printf('%.2f', percentage_change_1d), '(\.\d)0$', '\1') || ')' END,
      CASE WHEN percentage_change_10d < -10 THEN '10-day negative (' || regexp_replace(printf('%.2f', percentage_change_10d), '(\.\d)0$', '\1') || ')' END,
      CASE WHEN percentage_change_30d < -15 THEN '30-day negative (' || regexp_replace(printf('%.2f', percentage_change_30d), '(\.\d)0$', '\1') || ')' END
  ], lambda x: x IS NOT NULL) AS triggered
  FROM mv
),
al AS (SELECT * FROM lab WHERE len(triggered) > 0),
pairs AS (
  SELECT coalesce(n.run_at, o.run_at + INTERVAL 1 DAY) AS run_at, coalesce(n.stock_name, o.stock_name) AS stock_name,
         CASE WHEN n.run_at IS NULL THEN 'stopped' WHEN o.run_at IS NULL THEN 'started' ELSE 'continued' END AS status, n.triggered
  FROM al n FULL JOIN al o ON o.stock_name = n.stock_name AND o.run_at + INTERVAL 1 DAY = n.run_at
)
SELECT run_at, stock_name, status, percentage_change_1d, percentage_change_10d, percentage_change_30d, coalesce(pairs.triggered, CAST([] AS VARCHAR[])) AS triggered
FROM pairs LEFT JOIN mv USING (run_at, stock_name) WHERE run_at <= (SELECT max(run_at) FROM runs)
