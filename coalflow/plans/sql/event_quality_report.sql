WITH h AS (SELECT * FROM hauling_events), s AS (SELECT * FROM stockpile_events), b AS (SELECT * FROM barge_loading_events)
SELECT 'hauling_events' AS table_name, 'unknown_truck' AS check_name, (SELECT count(*) FROM h WHERE truck_id NOT IN (SELECT truck_id FROM dim_truck) OR truck_id IS NULL) AS failing_rows
UNION ALL SELECT 'hauling_events', 'unknown_route', (SELECT count(*) FROM h WHERE route IS NOT NULL AND route NOT IN (SELECT route_name FROM dim_route))
UNION ALL SELECT 'hauling_events', 'bad_status', (SELECT count(*) FROM h WHERE status IS NOT NULL AND status NOT IN ('loading', 'loaded', 'unloading', 'unloaded', 'empty', 'idle'))
UNION ALL SELECT 'hauling_events', 'bad_phase', (SELECT count(*) FROM h WHERE cycle_phase IS NOT NULL AND cycle_phase NOT IN ('loading', 'hauling', 'queuing', 'unloading', 'unloaded', 'returning', 'idle'))
UNION ALL SELECT 'hauling_events', 'bad_speed', (SELECT count(*) FROM h WHERE speed_kmh < 0 OR speed_kmh > 100)
UNION ALL SELECT 'hauling_events', 'bad_position', (SELECT count(*) FROM h WHERE latitude IS NULL OR longitude IS NULL OR latitude = 0 OR longitude = 0)
UNION ALL SELECT 'hauling_events', 'repeated_rows', (SELECT count(*) FROM h) - (SELECT count(*) FROM (SELECT DISTINCT * FROM h))
UNION ALL SELECT 'stockpile_events', 'unknown_stockpile', (SELECT count(*) FROM s WHERE stockpile_id NOT IN (SELECT stockpile_id FROM dim_stockpile))
UNION ALL SELECT 'stockpile_events', 'bad_level', (SELECT count(*) FROM s WHERE level_percentage IS NULL OR level_percentage < 0 OR level_percentage > 100)
UNION ALL SELECT 'stockpile_events', 'bad_tonnage', (SELECT count(*) FROM s WHERE estimated_tonnage IS NULL OR level_percentage IS NULL OR max_capacity_ton IS NULL
    OR abs(estimated_tonnage - level_percentage / 100 * max_capacity_ton) > 1)
UNION ALL SELECT 'stockpile_events', 'repeated_rows', (SELECT count(*) FROM s) - (SELECT count(*) FROM (SELECT DISTINCT * FROM s))
UNION ALL SELECT 'barge_loading_events', 'unknown_barge', (SELECT count(*) FROM b WHERE barge_id NOT IN (SELECT barge_id FROM dim_barge))
UNION ALL SELECT 'barge_loading_events', 'unknown_jetty', (SELECT count(*) FROM b WHERE jetty_id IS NULL OR jetty_id NOT IN (SELECT jetty_id FROM dim_jetty))
UNION ALL SELECT 'barge_loading_events', 'bad_status', (SELECT count(*) FROM b WHERE status IS NULL OR status NOT IN ('waiting', 'loading', 'loaded', 'departed'))
UNION ALL SELECT 'barge_loading_events', 'zero_target', (SELECT count(*) FROM b WHERE target_tonnage IS NULL OR target_tonnage = 0)
UNION ALL SELECT 'barge_loading_events', 'repeated_rows', (SELECT count(*) FROM b) - (SELECT count(*) FROM (SELECT DISTINCT * FROM b))
