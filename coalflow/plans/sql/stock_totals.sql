WITH k AS (SELECT d.max_capacity_ton, l.estimated_tonnage FROM dim_stockpile d LEFT JOIN (SELECT * FROM stockpile_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY stockpile_id ORDER BY timestamp DESC, level_percentage DESC NULLS LAST, estimated_tonnage DESC NULLS LAST, max_capacity_ton DESC NULLS LAST, coal_quality DESC NULLS LAST, temperature_celsius DESC NULLS LAST) = 1) l ON d.stockpile_id = l.stockpile_id),
a AS (SELECT coalesce(sum(estimated_tonnage::DECIMAL(28,8)), 0) AS o, sum(max_capacity_ton::DECIMAL(28,8)) AS c FROM k)
SELECT o::DOUBLE AS on_hand_ton, c::DOUBLE AS capacity_ton, (c - o)::DOUBLE AS free_ton, CASE WHEN c = 0 THEN NULL ELSE o::DOUBLE / c::DOUBLE END AS fill_ratio FROM a
