SELECT 'LOW_LEVEL' AS rule, 'stockpile' AS entity_type, stockpile_id AS entity_id, timestamp, level_percentage AS value,
  CASE WHEN level_percentage < 30 THEN 'CRITICAL' ELSE 'WARNING' END AS severity, 'Stockpile ' || stockpile_id || ' level is ' || CAST(level_percentage AS VARCHAR) || '%' AS message FROM (SELECT * FROM stockpile_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00') WHERE level_percentage < 50
