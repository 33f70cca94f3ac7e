SELECT d.stockpile_id, d.location, l.coal_quality, d.coal_quality_spec,
  CASE WHEN d.max_capacity_ton IS NULL OR d.max_capacity_ton = 0 THEN NULL ELSE l.estimated_tonnage / d.max_capacity_ton END AS fill_ratio,
  l.level_percentage, l.temperature_celsius,
  CASE WHEN l.temperature_celsius IS NULL THEN NULL WHEN l.temperature_celsius > 60 THEN 'CRITICAL' WHEN l.temperature_celsius > 50 THEN 'WARNING' ELSE 'NORMAL' END AS safety_band
FROM dim_stockpile d LEFT JOIN (SELECT * FROM stockpile_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY stockpile_id ORDER BY timestamp DESC, level_percentage DESC NULLS LAST, estimated_tonnage DESC NULLS LAST, max_capacity_ton DESC NULLS LAST, coal_quality DESC NULLS LAST, temperature_celsius DESC NULLS LAST) = 1) l ON d.stockpile_id = l.stockpile_id
