WITH manifest AS (
  SELECT DISTINCT o.source_system, i.target_schema, i.source_database, o.source_table, o.target_table,
         list_filter(list_transform(string_split(o.primary_key, ','), lambda p: trim(p)), lambda p: p <> '') AS pk_list,
         o.load_type, o.incremental_key
  FROM (SELECT DISTINCT source_system, source_table, target_table, primary_key, load_type, incremental_key FROM feed_objects) o
  JOIN integrations i ON i.source_system = o.source_system
),
hist AS (
  SELECT CAST(timezone(exchange_tz, date) AS DATE) AS date, CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, CAST(volume AS DOUBLE) AS volume,
         CASE WHEN isnan(dividends) THEN NULL ELSE dividends END AS dividends, CASE WHEN isnan(stock_splits) THEN NULL ELSE stock_splits END AS stock_splits,
         symbol AS source_table, 'feed_a' AS source_system
  FROM landed_history_a
  WHERE symbol IN (SELECT source_table FROM feed_objects WHERE source_system = 'feed_a')
),
ds AS (
  SELECT date, CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high, CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close, CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume, CASE WHEN isnan(exdividend) THEN NULL ELSE exdividend END AS exdividend, CASE WHEN isnan(split_ratio) THEN NULL ELSE split_ratio END AS split_ratio, CASE WHEN isnan(adj_open) THEN NULL ELSE adj_open END AS adj_open, CASE WHEN isnan(adj_high) THEN NULL ELSE adj_high END AS adj_high, CASE WHEN isnan(adj_low) THEN NULL ELSE adj_low END AS adj_low, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close, CASE WHEN isnan(adj_volume) THEN NULL ELSE adj_volume END AS adj_volume, source_table, source_system
  FROM (
    SELECT DISTINCT b.date, b.open, b.high, b.low, b.close, b.volume, b.exdividend, b.split_ratio, b.adj_open, b.adj_high, b.adj_low, b.adj_close, b.adj_volume, b.dataset_code AS source_table, i.source_system
    FROM landed_history_b b JOIN integrations i ON i.source_database = b.database_code
    WHERE (i.source_system, b.dataset_code) IN (SELECT source_system, source_table FROM feed_objects)
      AND (i.source_system, b.dataset_code) NOT IN (SELECT source_system, source_table FROM fetch_failures WHERE final)
  )
),
counts AS (
  SELECT source_system, source_table, count(*) AS n FROM (
    SELECT source_system, source_table FROM hist UNION ALL SELECT source_system, source_table FROM ds
  ) GROUP BY ALL
),
tried AS (
  SELECT source_system, source_table, CAST(count(*) AS INTEGER) AS attempts,
         arg_max(error_type, attempt) FILTER (WHERE final) AS final_error,
         bool_or(final) AS gave_up
  FROM fetch_failures GROUP BY ALL
),
status AS (
  SELECT o.source_system, o.source_table,
         CASE WHEN coalesce(t.gave_up, false) THEN 'failed' WHEN coalesce(c.n, 0) > 0 THEN 'loaded' ELSE 'empty' END AS status,
         CASE WHEN coalesce(t.gave_up, false) THEN 0 ELSE coalesce(c.n, 0) END AS rows_landed,
         coalesce(t.attempts, 0) AS attempts,
         CASE WHEN coalesce(t.gave_up, false) THEN t.final_error END AS error_type
  FROM (SELECT DISTINCT source_system, source_table FROM feed_objects) o
  LEFT JOIN counts c USING (source_system, source_table)
  LEFT JOIN tried t USING (source_system, source_table)
),
run AS (
  SELECT date_trunc('day', max(lakehouse_load_ts AT TIME ZONE 'UTC')) + INTERVAL 1 DAY AS t FROM bronze_bars
),
fresh AS (
  SELECT r.*, timezone('UTC', (SELECT t FROM run)) AS lakehouse_load_ts,
         array_to_string(list_filter(list_transform(m.pk_list, lambda k: CASE k WHEN 'source_table' THEN r.source_table
             WHEN 'date' THEN strftime(r.date, '%Y-%m-%d') WHEN 'source_system' THEN r.source_system END),
             lambda x: x IS NOT NULL), '_') AS lakehouse_pk
  FROM (SELECT date, open, high, low, close, volume, dividends, stock_splits, NULL::DOUBLE AS exdividend,
               NULL::DOUBLE AS split_ratio, NULL::DOUBLE AS adj_close, source_table, source_system,
               NULL::DOUBLE AS adj_open, NULL::DOUBLE AS adj_high, NULL::DOUBLE AS adj_low, NULL::DOUBLE AS adj_volume
        FROM hist
        UNION ALL
        SELECT date, open, high, low, close, volume, NULL, NULL, exdividend, split_ratio, adj_close, source_table,
               source_system, adj_open, adj_high, adj_low, adj_volume
        FROM ds) r
  JOIN manifest m USING (source_system, source_table)
),
loaded AS (
  SELECT f.* FROM fresh f JOIN status s USING (source_system, source_table) WHERE s.status = 'loaded'
),
old AS (
  SELECT date, open, high, low, close, volume, dividends, stock_splits, exdividend, split_ratio, adj_close,
         source_table, lakehouse_load_ts, lakehouse_pk, source_system,
         NULL::DOUBLE AS adj_open, NULL::DOUBLE AS adj_high, NULL::DOUBLE AS adj_low, NULL::DOUBLE AS adj_volume
  FROM bronze_bars
),
newbronze AS (
  SELECT date, open, high, low, close, volume, dividends, stock_splits, exdividend, split_ratio, adj_close, source_table, lakehouse_load_ts, lakehouse_pk, source_system, adj_open, adj_high, adj_low, adj_volume FROM old
  WHERE (source_system, source_table) NOT IN (SELECT source_system, source_table FROM loaded)
  UNION ALL
  SELECT date, open, high, low, close, volume, dividends, stock_splits, exdividend, split_ratio, adj_close, source_table, lakehouse_load_ts, lakehouse_pk, source_system, adj_open, adj_high, adj_low, adj_volume FROM loaded
),
latest AS (
  SELECT * FROM newbronze
  QUALIFY row_number() OVER (PARTITION BY source_system, lakehouse_pk ORDER BY lakehouse_load_ts DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, date DESC NULLS LAST, source_table DESC NULLS LAST, dividends DESC NULLS LAST, stock_splits DESC NULLS LAST, exdividend DESC NULLS LAST, split_ratio DESC NULLS LAST, adj_close DESC NULLS LAST) = 1
),
valid AS (
  SELECT *, CAST(round(CAST((close - open) / open * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS percentage_change_1d FROM latest WHERE open IS NOT NULL AND NOT isnan(open) AND open <> 0 AND close IS NOT NULL AND NOT isnan(close) AND close <> 0
),
silver AS (
  SELECT date, open, high, low, close, volume, dividends, stock_splits, exdividend, split_ratio, adj_close,
         source_table, lakehouse_load_ts, lakehouse_pk, source_system, percentage_change_1d,
         avg(close) OVER (PARTITION BY source_system, source_table ORDER BY date, lakehouse_pk
                          ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS "7_day_moving_avg",
         stddev_samp(percentage_change_1d) OVER (PARTITION BY source_system, source_table ORDER BY date, lakehouse_pk
                          ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS "30_day_volatility"
  FROM valid
),
conf AS (
  SELECT source_table AS stock_name, date, open, high, low, close, volume, percentage_change_1d,
         "7_day_moving_avg", "30_day_volatility", source_system
  FROM silver
),
m0 AS (
  SELECT *, lag(close, 10) OVER (PARTITION BY stock_name ORDER BY date, source_system) AS prev_close_10d FROM conf
),
f0 AS (SELECT * FROM m0 WHERE prev_close_10d IS NOT NULL),
m1 AS (
  SELECT *, lag(close, 30) OVER (PARTITION BY stock_name ORDER BY date, source_system) AS prev_close_30d FROM f0
),
f1 AS (SELECT * FROM m1 WHERE prev_close_30d IS NOT NULL),
mv AS (
  SELECT stock_name, date, open, high, low, close, volume, percentage_change_1d, "7_day_moving_avg", "30_day_volatility",
       prev_close_10d, close - prev_close_10d AS price_change_10d, CAST(round(CAST((close - prev_close_10d) / prev_close_10d * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS percentage_change_10d,
       prev_close_30d, close - prev_close_30d AS price_change_30d, CAST(round(CAST((close - prev_close_30d) / prev_close_30d * 100 AS DECIMAL(38,9)), 2) AS DOUBLE) AS percentage_change_30d,
       (SELECT t FROM run) AS last_updated_UTC
  FROM f1
  QUALIFY row_number() OVER (PARTITION BY stock_name ORDER BY date DESC, source_system DESC) = 1
),
al AS (
  SELECT stock_name, percentage_change_1d, percentage_change_10d, percentage_change_30d FROM mv
  WHERE coalesce(percentage_change_1d > 1.5, false) OR coalesce(percentage_change_1d < -1.5, false)
     OR coalesce(percentage_change_10d > 10, false) OR coalesce(percentage_change_10d < -10, false)
     OR coalesce(percentage_change_30d > 15, false) OR coalesce(percentage_change_30d < -15, false)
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
  FROM al
)
SELECT *, 'Stock: ' || stock_name || ', Triggered Thresholds: ' || array_to_string(triggered, ', ') AS message FROM lab
