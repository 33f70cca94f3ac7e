SELECT 'truck' AS asset_type, count(*) AS assets FROM dim_truck UNION ALL SELECT 'stockpile', count(*) FROM dim_stockpile
UNION ALL SELECT 'barge', count(*) FROM dim_barge UNION ALL SELECT 'jetty', count(*) FROM dim_jetty UNION ALL SELECT 'route', count(*) FROM dim_route
