SELECT 'hauling_events' AS table_name, 9 AS columns, count(*) AS row_count FROM hauling_events
UNION ALL SELECT 'stockpile_events', 7, count(*) FROM stockpile_events
UNION ALL SELECT 'barge_loading_events', 8, count(*) FROM barge_loading_events
UNION ALL SELECT 'telemetry_messages', 5, count(*) FROM telemetry_messages
UNION ALL SELECT 'dim_truck', 6, count(*) FROM dim_truck
UNION ALL SELECT 'dim_route', 6, count(*) FROM dim_route
UNION ALL SELECT 'dim_stockpile', 5, count(*) FROM dim_stockpile
UNION ALL SELECT 'dim_barge', 5, count(*) FROM dim_barge
UNION ALL SELECT 'dim_jetty', 5, count(*) FROM dim_jetty
