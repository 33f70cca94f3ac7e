SELECT stockpile_id, timestamp, level_percentage, max_capacity_ton, estimated_tonnage,
  round(level_percentage::DECIMAL(28,8) * max_capacity_ton::DECIMAL(28,8) / 100, 0)::DOUBLE AS derived_tonnage,
  estimated_tonnage - round(level_percentage::DECIMAL(28,8) * max_capacity_ton::DECIMAL(28,8) / 100, 0)::DOUBLE AS tonnage_gap
FROM stockpile_events
