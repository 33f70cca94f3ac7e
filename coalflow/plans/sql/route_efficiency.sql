WITH t AS (SELECT route, sum(payload_ton::DECIMAL(28,8))::DOUBLE AS tons, count(*) AS trips FROM hauling_events WHERE status = 'unloaded' GROUP BY route)
SELECT d.route_id, d.route_name, d.distance_km, t.tons AS total_tonnage, coalesce(t.trips, 0) AS total_trips,
  CASE WHEN t.tons IS NULL THEN NULL WHEN d.distance_km = 0 THEN 0.0 ELSE t.tons / d.distance_km END AS tons_per_km
FROM dim_route d LEFT JOIN t ON d.route_name = t.route
