SELECT route, coalesce(sum(payload_ton::DECIMAL(28,8))::DOUBLE, 0.0) AS total_tonnage, count(*) AS total_trips
FROM hauling_events WHERE status = 'unloaded' GROUP BY route
