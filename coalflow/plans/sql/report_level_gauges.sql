SELECT d.stockpile_id, d.stockpile_name, d.max_capacity_ton, l.level_percentage,
  CASE WHEN l.level_percentage IS NULL THEN NULL WHEN l.level_percentage < 30 OR l.level_percentage > 90 THEN 'red'
       WHEN l.level_percentage < 50 THEN 'yellow' ELSE 'green' END AS zone
FROM dim_stockpile d LEFT JOIN (SELECT * FROM stockpile_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY stockpile_id ORDER BY timestamp DESC, level_percentage DESC NULLS LAST, estimated_tonnage DESC NULLS LAST, max_capacity_ton DESC NULLS LAST, coal_quality DESC NULLS LAST, temperature_celsius DESC NULLS LAST) = 1) l ON d.stockpile_id = l.stockpile_id
