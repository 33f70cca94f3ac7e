SELECT 'truck' AS entity_type, truck_id AS entity_id, timestamp, status, payload_ton, NULL::DOUBLE AS level_percentage,
  NULL::DOUBLE AS temperature_celsius, NULL::DOUBLE AS loaded_tonnage, NULL::VARCHAR AS jetty_id FROM (SELECT * FROM hauling_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY timestamp DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST, speed_kmh DESC NULLS LAST, payload_ton DESC NULLS LAST, status DESC NULLS LAST, route DESC NULLS LAST, cycle_phase DESC NULLS LAST) = 1) a
UNION ALL SELECT 'stockpile', stockpile_id, timestamp, NULL, NULL, level_percentage, temperature_celsius, NULL, NULL FROM (SELECT * FROM stockpile_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY stockpile_id ORDER BY timestamp DESC, level_percentage DESC NULLS LAST, estimated_tonnage DESC NULLS LAST, max_capacity_ton DESC NULLS LAST, coal_quality DESC NULLS LAST, temperature_celsius DESC NULLS LAST) = 1) b
UNION ALL SELECT 'barge', barge_id, timestamp, status, NULL, NULL, NULL, loaded_tonnage, jetty_id FROM (SELECT * FROM barge_loading_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY barge_id ORDER BY timestamp DESC, jetty_id DESC NULLS LAST, loading_rate_tph DESC NULLS LAST, loaded_tonnage DESC NULLS LAST, target_tonnage DESC NULLS LAST, status DESC NULLS LAST, eta_completion DESC NULLS LAST) = 1) c
