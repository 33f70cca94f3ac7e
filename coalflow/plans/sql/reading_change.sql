SELECT stockpile_id, timestamp, level_percentage, lag(level_percentage) OVER w AS prev_level,
  level_percentage - lag(level_percentage) OVER w AS delta,
  CASE WHEN lag(level_percentage) OVER w IS NULL OR lag(level_percentage) OVER w = 0 THEN NULL
       ELSE (level_percentage - lag(level_percentage) OVER w) / lag(level_percentage) OVER w END AS rel_change
FROM stockpile_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' WINDOW w AS (PARTITION BY stockpile_id ORDER BY timestamp, level_percentage ASC NULLS FIRST, estimated_tonnage ASC NULLS FIRST, max_capacity_ton ASC NULLS FIRST, coal_quality ASC NULLS FIRST, temperature_celsius ASC NULLS FIRST)
