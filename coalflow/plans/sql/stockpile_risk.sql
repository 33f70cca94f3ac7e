SELECT stockpile_id, level_percentage, temperature_celsius,
  CAST(CASE WHEN level_percentage < 30 THEN 2 WHEN level_percentage < 50 THEN 1 ELSE 0 END AS INTEGER) AS level_points,
  CAST(CASE WHEN temperature_celsius > 60 THEN 2 WHEN temperature_celsius > 50 THEN 1 ELSE 0 END AS INTEGER) AS heat_points,
  CAST(level_points + heat_points AS INTEGER) AS risk_score
FROM (SELECT * FROM stockpile_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY stockpile_id ORDER BY timestamp DESC, level_percentage DESC NULLS LAST, estimated_tonnage DESC NULLS LAST, max_capacity_ton DESC NULLS LAST, coal_quality DESC NULLS LAST, temperature_celsius DESC NULLS LAST) = 1) l ORDER BY risk_score DESC, stockpile_id
