SELECT CAST(strftime(e.timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_key, j.jetty_name,
  sum(e.loading_rate_tph::DECIMAL(28,8))::DOUBLE / count(e.loading_rate_tph) AS avg_loading_rate, 1000.0 AS target_rate
FROM barge_loading_events e LEFT JOIN dim_jetty j ON e.jetty_id = j.jetty_id WHERE e.status = 'loading' GROUP BY 1, 2
