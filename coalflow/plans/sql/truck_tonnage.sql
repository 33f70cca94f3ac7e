SELECT truck_id,
  round(coalesce(sum(payload_ton::DECIMAL(28,8)), 0), 1)::DOUBLE AS total_tonnage,
  count(*) AS trip_count,
  (CASE WHEN (count(*)) IS NULL OR (count(*)) = 0 OR (round(coalesce(sum(payload_ton::DECIMAL(28,8)), 0), 1)) IS NULL THEN NULL WHEN ((round(coalesce(sum(payload_ton::DECIMAL(28,8)), 0), 1))::DECIMAL(38,8) * 100000000)::HUGEINT * 10 >= 0 THEN ((((round(coalesce(sum(payload_ton::DECIMAL(28,8)), 0), 1))::DECIMAL(38,8) * 100000000)::HUGEINT * 10 * 2 + abs(((count(*))::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((count(*))::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((count(*))::DECIMAL(38,8) * 100000000)::HUGEINT) / 10.0 ELSE -((-((round(coalesce(sum(payload_ton::DECIMAL(28,8)), 0), 1))::DECIMAL(38,8) * 100000000)::HUGEINT * 10 * 2 + abs(((count(*))::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((count(*))::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((count(*))::DECIMAL(38,8) * 100000000)::HUGEINT) / 10.0 END) AS avg_per_trip
FROM hauling_events WHERE timestamp > TIMESTAMPTZ '2025-06-13 18:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' AND status = 'unloaded'
GROUP BY truck_id ORDER BY total_tonnage DESC, truck_id
