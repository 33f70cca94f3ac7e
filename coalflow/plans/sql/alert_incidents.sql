WITH alerts AS (
  SELECT 'LOW_LEVEL' AS rule, stockpile_id AS entity_id, timestamp, level_percentage AS value, level_percentage < 30 AS critical
  FROM stockpile_events WHERE level_percentage < 50
  UNION ALL SELECT 'OVERFILL', stockpile_id, timestamp, level_percentage, true FROM stockpile_events WHERE level_percentage > 90
  UNION ALL SELECT 'HIGH_TEMPERATURE', stockpile_id, timestamp, temperature_celsius, temperature_celsius > 60
  FROM stockpile_events WHERE temperature_celsius > 50
  UNION ALL SELECT 'SLOW_LOADING', barge_id, timestamp, loading_rate_tph, false
  FROM barge_loading_events WHERE status = 'loading' AND loading_rate_tph < 700),
steps AS (
  SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY rule, entity_id ORDER BY timestamp) > INTERVAL 60 MINUTE, true) AS begins
  FROM alerts WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY rule, entity_id ORDER BY timestamp) AS incident FROM steps)
SELECT rule, entity_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(DISTINCT timestamp) AS readings,
  CASE WHEN rule IN ('LOW_LEVEL', 'SLOW_LOADING') THEN min(value) ELSE max(value) END AS worst_value,
  CASE WHEN bool_or(critical) THEN 'CRITICAL' ELSE 'WARNING' END AS severity,
  max(timestamp) >= TIMESTAMPTZ '2025-06-14 17:00:00+00' AS is_open
FROM numbered GROUP BY rule, entity_id, incident
