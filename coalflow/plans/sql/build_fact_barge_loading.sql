SELECT *, CAST(strftime(timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_key FROM barge_loading_events
