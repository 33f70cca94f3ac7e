WITH feeds AS (SELECT s.stockpile_id, j.jetty_id FROM dim_stockpile s JOIN dim_jetty j ON s.location = j.location),
heat AS (SELECT 'HIGH_TEMPERATURE' AS rule, 'stockpile' AS entity_type, stockpile_id AS entity_id, timestamp, temperature_celsius AS value,
  CASE WHEN temperature_celsius > 60 THEN 'CRITICAL' ELSE 'WARNING' END AS severity, 'Stockpile ' || stockpile_id || ' temperature is ' || CAST(temperature_celsius AS VARCHAR) || ' C' AS message FROM (SELECT * FROM stockpile_events WHERE timestamp > TIMESTAMPTZ '2025-06-13 18:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00') WHERE temperature_celsius > 50),
drops AS (SELECT * FROM (WITH r AS (SELECT *, lag(status) OVER w AS ps, lag(loading_rate_tph) OVER w AS pr FROM barge_loading_events
  WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' WINDOW w AS (PARTITION BY barge_id ORDER BY timestamp, jetty_id ASC NULLS FIRST, loading_rate_tph ASC NULLS FIRST, loaded_tonnage ASC NULLS FIRST, target_tonnage ASC NULLS FIRST, status ASC NULLS FIRST, eta_completion ASC NULLS FIRST))
SELECT 'RATE_DROP' AS rule, 'barge' AS entity_type, barge_id AS entity_id, timestamp, (pr - loading_rate_tph) / pr AS value,
  'WARNING' AS severity, 'Barge ' || barge_id || ' loading rate fell from ' || CAST(pr AS VARCHAR) || ' to ' || CAST(loading_rate_tph AS VARCHAR) || ' t/h' AS message
FROM r WHERE status = 'loading' AND ps = 'loading' AND loading_rate_tph IS NOT NULL AND pr IS NOT NULL AND pr > 0
  AND (pr::DECIMAL(28,8) - loading_rate_tph::DECIMAL(28,8)) >= 0.4 * pr::DECIMAL(28,8)) WHERE timestamp > TIMESTAMPTZ '2025-06-13 18:00:00+00'),
starved AS (SELECT 'STARVED_BARGE' AS rule, 'stockpile' AS entity_type, ls.stockpile_id AS entity_id, lb.barge_id, ls.timestamp,
  ls.level_percentage AS value, 'WARNING' AS severity,
  'Stockpile ' || ls.stockpile_id || ' at ' || CAST(ls.level_percentage AS VARCHAR) || '% while barge ' || lb.barge_id || ' waits at ' || lb.jetty_id AS message
FROM (SELECT * FROM stockpile_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY stockpile_id ORDER BY timestamp DESC, level_percentage DESC NULLS LAST, estimated_tonnage DESC NULLS LAST, max_capacity_ton DESC NULLS LAST, coal_quality DESC NULLS LAST, temperature_celsius DESC NULLS LAST) = 1) ls JOIN feeds f ON ls.stockpile_id = f.stockpile_id JOIN (SELECT * FROM barge_loading_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY barge_id ORDER BY timestamp DESC, jetty_id DESC NULLS LAST, loading_rate_tph DESC NULLS LAST, loaded_tonnage DESC NULLS LAST, target_tonnage DESC NULLS LAST, status DESC NULLS LAST, eta_completion DESC NULLS LAST) = 1) lb ON lb.jetty_id = f.jetty_id
WHERE ls.level_percentage < 30 AND lb.status = 'waiting'),
a AS (SELECT rule, severity, entity_id, timestamp FROM heat UNION ALL SELECT rule, severity, entity_id, timestamp FROM drops
      UNION ALL SELECT rule, severity, entity_id, timestamp FROM starved)
SELECT CASE WHEN rule = 'HIGH_TEMPERATURE' AND severity = 'CRITICAL' THEN 'TriggerSafetyProtocol'
            WHEN rule = 'STARVED_BARGE' THEN 'RedirectTrucks' WHEN rule = 'RATE_DROP' THEN 'CreateMaintenanceTicket' END AS action,
       CAST(CASE WHEN rule = 'HIGH_TEMPERATURE' AND severity = 'CRITICAL' THEN 1 WHEN rule = 'STARVED_BARGE' THEN 2
            WHEN rule = 'RATE_DROP' THEN 3 END AS INTEGER) AS priority, rule, entity_id, timestamp
FROM a WHERE (rule = 'HIGH_TEMPERATURE' AND severity = 'CRITICAL') OR rule IN ('STARVED_BARGE', 'RATE_DROP')
ORDER BY priority, timestamp DESC, entity_id
