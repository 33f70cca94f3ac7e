SELECT 'hauling_events' AS table_name, CAST(strftime(timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_key, count(*) AS row_count FROM hauling_events
  WHERE timestamp > TIMESTAMPTZ '2025-03-17 00:00:00+00' GROUP BY 2
UNION ALL SELECT 'stockpile_events', CAST(strftime(timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER), count(*) FROM stockpile_events WHERE timestamp > TIMESTAMPTZ '2025-03-17 00:00:00+00' GROUP BY 2
UNION ALL SELECT 'barge_loading_events', CAST(strftime(timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER), count(*) FROM barge_loading_events WHERE timestamp > TIMESTAMPTZ '2025-03-17 00:00:00+00' GROUP BY 2
