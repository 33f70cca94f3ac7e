SELECT stockpile_id, timestamp, level_percentage, estimated_tonnage, temperature_celsius FROM (SELECT * FROM stockpile_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY stockpile_id ORDER BY timestamp DESC, level_percentage DESC NULLS LAST, estimated_tonnage DESC NULLS LAST, max_capacity_ton DESC NULLS LAST, coal_quality DESC NULLS LAST, temperature_celsius DESC NULLS LAST) = 1) l
WHERE level_percentage IS NOT NULL ORDER BY level_percentage DESC, stockpile_id LIMIT 1
