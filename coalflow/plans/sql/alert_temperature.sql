SELECT 'HIGH_TEMPERATURE' AS rule, 'stockpile' AS entity_type, stockpile_id AS entity_id, timestamp, temperature_celsius AS value,
  CASE WHEN temperature_celsius > 60 THEN 'CRITICAL' ELSE 'WARNING' END AS severity, 'Stockpile ' || stockpile_id || ' temperature is ' || CAST(temperature_celsius AS VARCHAR) || ' C' AS message FROM (SELECT * FROM stockpile_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00') WHERE temperature_celsius > 50
