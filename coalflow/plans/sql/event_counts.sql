SELECT 'hauling_events' AS table_name, count(*) AS row_count FROM hauling_events
UNION ALL SELECT 'stockpile_events', count(*) FROM stockpile_events
UNION ALL SELECT 'barge_loading_events', count(*) FROM barge_loading_events
