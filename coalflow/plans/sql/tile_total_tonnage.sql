SELECT coalesce(round(sum(payload_ton::DECIMAL(28,8)), 0)::DOUBLE, 0.0) AS total_tonnage
FROM hauling_events WHERE timestamp > TIMESTAMPTZ '2025-06-13 18:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' AND status = 'unloaded'
