WITH p AS (SELECT truck_id, route, coalesce(sum(payload_ton::DECIMAL(28,8))::DOUBLE, 0.0) AS total_tonnage, count(*) AS total_trips
  FROM hauling_events WHERE status = 'unloaded' GROUP BY truck_id, route)
SELECT CAST(row_number() OVER (ORDER BY total_tonnage DESC, truck_id, route NULLS FIRST) AS INTEGER) AS rank_no, truck_id, route, total_tonnage, total_trips
FROM p QUALIFY rank_no <= 10
