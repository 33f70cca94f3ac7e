WITH feeds AS (SELECT s.stockpile_id, j.jetty_id FROM dim_stockpile s JOIN dim_jetty j ON s.location = j.location),
ls AS (SELECT * FROM stockpile_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY stockpile_id ORDER BY timestamp DESC, level_percentage DESC NULLS LAST, estimated_tonnage DESC NULLS LAST, max_capacity_ton DESC NULLS LAST, coal_quality DESC NULLS LAST, temperature_celsius DESC NULLS LAST) = 1),
lb AS (SELECT * FROM barge_loading_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY barge_id ORDER BY timestamp DESC, jetty_id DESC NULLS LAST, loading_rate_tph DESC NULLS LAST, loaded_tonnage DESC NULLS LAST, target_tonnage DESC NULLS LAST, status DESC NULLS LAST, eta_completion DESC NULLS LAST) = 1),
idle_open AS (WITH r AS (SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS pv FROM hauling_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
        WINDOW w AS (PARTITION BY truck_id ORDER BY timestamp, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, speed_kmh ASC NULLS FIRST, payload_ton ASC NULLS FIRST, status ASC NULLS FIRST, route ASC NULLS FIRST, cycle_phase ASC NULLS FIRST)),
s AS (SELECT *, sum(CASE WHEN rn = 1 OR pv IS DISTINCT FROM status THEN 1 ELSE 0 END)
        OVER (PARTITION BY truck_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS seg FROM r),
g AS (SELECT truck_id, seg, max(status) AS status, min(timestamp) AS run_start, count(*) AS readings FROM s GROUP BY truck_id, seg),
runs AS (SELECT truck_id, status, run_start, coalesce(lead(run_start) OVER (PARTITION BY truck_id ORDER BY seg), TIMESTAMPTZ '2025-06-14 18:00:00+00') AS run_end,
           readings, lead(run_start) OVER (PARTITION BY truck_id ORDER BY seg) IS NULL AS is_open FROM g)
SELECT 'IDLE_TRUCK' AS rule, 'truck' AS entity_type, truck_id AS entity_id, run_start AS timestamp, (epoch_us(run_end) - epoch_us(run_start)) / 60000000.0 AS value,
  'WARNING' AS severity, 'Truck ' || truck_id || ' idle for ' || CAST(floor((epoch_us(run_end) - epoch_us(run_start)) / 60000000) AS BIGINT) || ' minutes' AS message
FROM runs WHERE status = 'idle' AND (epoch_us(run_end) - epoch_us(run_start)) > 1800000000 AND is_open),
stuck_open AS (WITH r AS (SELECT *, row_number() OVER w AS rn, lag(level_percentage) OVER w AS pv FROM stockpile_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
        WINDOW w AS (PARTITION BY stockpile_id ORDER BY timestamp, level_percentage ASC NULLS FIRST, estimated_tonnage ASC NULLS FIRST, max_capacity_ton ASC NULLS FIRST, coal_quality ASC NULLS FIRST, temperature_celsius ASC NULLS FIRST)),
s AS (SELECT *, sum(CASE WHEN rn = 1 OR pv IS DISTINCT FROM level_percentage THEN 1 ELSE 0 END)
        OVER (PARTITION BY stockpile_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS seg FROM r),
g AS (SELECT stockpile_id, seg, max(level_percentage) AS level_percentage, min(timestamp) AS run_start, count(*) AS readings FROM s GROUP BY stockpile_id, seg),
runs AS (SELECT stockpile_id, level_percentage, run_start, coalesce(lead(run_start) OVER (PARTITION BY stockpile_id ORDER BY seg), TIMESTAMPTZ '2025-06-14 18:00:00+00') AS run_end,
           readings, lead(run_start) OVER (PARTITION BY stockpile_id ORDER BY seg) IS NULL AS is_open FROM g)
SELECT 'STUCK_SENSOR' AS rule, 'stockpile' AS entity_type, stockpile_id AS entity_id, run_start AS timestamp, (epoch_us(run_end) - epoch_us(run_start)) / 3600000000.0 AS value,
  'WARNING' AS severity, 'Stockpile ' || stockpile_id || ' level stuck at ' || CAST(level_percentage AS VARCHAR) || '% for ' || CAST(floor((epoch_us(run_end) - epoch_us(run_start)) / 60000000) AS BIGINT) || ' minutes' AS message
FROM runs WHERE level_percentage IS NOT NULL AND (epoch_us(run_end) - epoch_us(run_start)) > 21600000000 AND is_open),
wait_open AS (WITH r AS (SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS pv FROM barge_loading_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
        WINDOW w AS (PARTITION BY barge_id ORDER BY timestamp, jetty_id ASC NULLS FIRST, loading_rate_tph ASC NULLS FIRST, loaded_tonnage ASC NULLS FIRST, target_tonnage ASC NULLS FIRST, status ASC NULLS FIRST, eta_completion ASC NULLS FIRST)),
s AS (SELECT *, sum(CASE WHEN rn = 1 OR pv IS DISTINCT FROM status THEN 1 ELSE 0 END)
        OVER (PARTITION BY barge_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS seg FROM r),
g AS (SELECT barge_id, seg, max(status) AS status, min(timestamp) AS run_start, count(*) AS readings FROM s GROUP BY barge_id, seg),
runs AS (SELECT barge_id, status, run_start, coalesce(lead(run_start) OVER (PARTITION BY barge_id ORDER BY seg), TIMESTAMPTZ '2025-06-14 18:00:00+00') AS run_end,
           readings, lead(run_start) OVER (PARTITION BY barge_id ORDER BY seg) IS NULL AS is_open FROM g)
SELECT 'BARGE_WAIT' AS rule, 'barge' AS entity_type, barge_id AS entity_id, run_start AS timestamp, (epoch_us(run_end) - epoch_us(run_start)) / 3600000000.0 AS value,
  'WARNING' AS severity, 'Barge ' || barge_id || ' waiting for ' || CAST(floor((epoch_us(run_end) - epoch_us(run_start)) / 60000000) AS BIGINT) || ' minutes' AS message
FROM runs WHERE status = 'waiting' AND (epoch_us(run_end) - epoch_us(run_start)) > 14400000000 AND is_open),
starved AS (SELECT 'STARVED_BARGE' AS rule, 'stockpile' AS entity_type, ls.stockpile_id AS entity_id, lb.barge_id, ls.timestamp,
  ls.level_percentage AS value, 'WARNING' AS severity,
  'Stockpile ' || ls.stockpile_id || ' at ' || CAST(ls.level_percentage AS VARCHAR) || '% while barge ' || lb.barge_id || ' waits at ' || lb.jetty_id AS message
FROM (SELECT * FROM stockpile_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY stockpile_id ORDER BY timestamp DESC, level_percentage DESC NULLS LAST, estimated_tonnage DESC NULLS LAST, max_capacity_ton DESC NULLS LAST, coal_quality DESC NULLS LAST, temperature_celsius DESC NULLS LAST) = 1) ls JOIN feeds f ON ls.stockpile_id = f.stockpile_id JOIN (SELECT * FROM barge_loading_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY barge_id ORDER BY timestamp DESC, jetty_id DESC NULLS LAST, loading_rate_tph DESC NULLS LAST, loaded_tonnage DESC NULLS LAST, target_tonnage DESC NULLS LAST, status DESC NULLS LAST, eta_completion DESC NULLS LAST) = 1) lb ON lb.jetty_id = f.jetty_id
WHERE ls.level_percentage < 30 AND lb.status = 'waiting')
SELECT rule, entity_type, entity_id, timestamp, value, severity FROM (SELECT 'LOW_LEVEL' AS rule, 'stockpile' AS entity_type, stockpile_id AS entity_id, timestamp, level_percentage AS value,
  CASE WHEN level_percentage < 30 THEN 'CRITICAL' ELSE 'WARNING' END AS severity, 'Stockpile ' || stockpile_id || ' level is ' || CAST(level_percentage AS VARCHAR) || '%' AS message FROM ls WHERE level_percentage < 50)
UNION ALL SELECT rule, entity_type, entity_id, timestamp, value, severity FROM (SELECT 'OVERFILL' AS rule, 'stockpile' AS entity_type, stockpile_id AS entity_id, timestamp, level_percentage AS value,
  'CRITICAL' AS severity, 'Stockpile ' || stockpile_id || ' is overfilled at ' || CAST(level_percentage AS VARCHAR) || '%' AS message FROM ls WHERE level_percentage > 90)
UNION ALL SELECT rule, entity_type, entity_id, timestamp, value, severity FROM (SELECT 'HIGH_TEMPERATURE' AS rule, 'stockpile' AS entity_type, stockpile_id AS entity_id, timestamp, temperature_celsius AS value,
  CASE WHEN temperature_celsius > 60 THEN 'CRITICAL' ELSE 'WARNING' END AS severity, 'Stockpile ' || stockpile_id || ' temperature is ' || CAST(temperature_celsius AS VARCHAR) || ' C' AS message FROM ls WHERE temperature_celsius > 50)
UNION ALL SELECT rule, entity_type, entity_id, timestamp, value, severity FROM (SELECT 'SLOW_LOADING' AS rule, 'barge' AS entity_type, barge_id AS entity_id, timestamp, loading_rate_tph AS value,
  'WARNING' AS severity, 'Barge ' || barge_id || ' is loading at ' || CAST(loading_rate_tph AS VARCHAR) || ' t/h' AS message FROM lb WHERE status = 'loading' AND loading_rate_tph < 700)
UNION ALL SELECT rule, entity_type, entity_id, timestamp, value, severity FROM idle_open
UNION ALL SELECT rule, entity_type, entity_id, timestamp, value, severity FROM stuck_open
UNION ALL SELECT rule, entity_type, entity_id, timestamp, value, severity FROM wait_open
UNION ALL SELECT rule, entity_type, entity_id, timestamp, value, severity FROM starved
