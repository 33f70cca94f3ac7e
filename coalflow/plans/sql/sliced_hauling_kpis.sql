WITH f AS (SELECT h.*, t.truck_type, r.route_category FROM hauling_events h
  LEFT JOIN dim_truck t ON h.truck_id = t.truck_id LEFT JOIN dim_route r ON h.route = r.route_name
  WHERE t.truck_type IN ('HX-90 Rigid Hauler') AND r.route_category IN ('Pit-to-ROM'))
SELECT truck_type, count(*) FILTER (WHERE status = 'unloaded') AS trips,
  CASE WHEN count(*) FILTER (WHERE status = 'unloaded') > 0 THEN sum(CASE WHEN status = 'unloaded' THEN payload_ton::DECIMAL(28,8) END)::DOUBLE END AS total_tonnage
FROM f GROUP BY truck_type
