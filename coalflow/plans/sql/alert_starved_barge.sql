WITH feeds AS (SELECT s.stockpile_id, j.jetty_id FROM dim_stockpile s JOIN dim_jetty j ON s.location = j.location)
SELECT 'STARVED_BARGE' AS rule, 'stockpile' AS entity_type, ls.stockpile_id AS entity_id, lb.barge_id, ls.timestamp,
  ls.level_percentage AS value, 'WARNING' AS severity,
  'Stockpile ' || ls.stockpile_id || ' at ' || CAST(ls.level_percentage AS VARCHAR) || '% while barge ' || lb.barge_id || ' waits at ' || lb.jetty_id AS message
FROM (SELECT * FROM stockpile_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY stockpile_id ORDER BY timestamp DESC, level_percentage DESC NULLS LAST, estimated_tonnage DESC NULLS LAST, max_capacity_ton DESC NULLS LAST, coal_quality DESC NULLS LAST, temperature_celsius DESC NULLS LAST) = 1) ls JOIN feeds f ON ls.stockpile_id = f.stockpile_id JOIN (SELECT * FROM barge_loading_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY barge_id ORDER BY timestamp DESC, jetty_id DESC NULLS LAST, loading_rate_tph DESC NULLS LAST, loaded_tonnage DESC NULLS LAST, target_tonnage DESC NULLS LAST, status DESC NULLS LAST, eta_completion DESC NULLS LAST) = 1) lb ON lb.jetty_id = f.jetty_id
WHERE ls.level_percentage < 30 AND lb.status = 'waiting'
