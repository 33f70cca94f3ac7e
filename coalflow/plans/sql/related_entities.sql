SELECT 'truck_route' AS pair_type, truck_id AS left_id, route AS right_id, count(*) AS readings FROM hauling_events WHERE route IS NOT NULL GROUP BY 2, 3
UNION ALL SELECT 'barge_jetty', barge_id, jetty_id, count(*) FROM barge_loading_events WHERE jetty_id IS NOT NULL GROUP BY 2, 3
