SELECT 'OVERFILL' AS rule, 'stockpile' AS entity_type, stockpile_id AS entity_id, timestamp, level_percentage AS value,
  'CRITICAL' AS severity, 'Stockpile ' || stockpile_id || ' is overfilled at ' || CAST(level_percentage AS VARCHAR) || '%' AS message FROM (SELECT * FROM stockpile_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00') WHERE level_percentage > 90
