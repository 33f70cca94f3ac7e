SELECT DISTINCT 'fills' AS edge_type, h.truck_id AS src_id, s.stockpile_id AS dst_id FROM hauling_events h
  JOIN dim_route r ON h.route = r.route_name JOIN dim_stockpile s ON r.destination = s.location
UNION SELECT DISTINCT 'loads', s.stockpile_id, b.barge_id FROM barge_loading_events b JOIN dim_jetty j ON b.jetty_id = j.jetty_id
  JOIN dim_stockpile s ON j.location = s.location
