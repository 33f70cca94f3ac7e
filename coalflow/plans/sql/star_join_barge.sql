WITH cal AS (SELECT CAST(d AS DATE) AS full_date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
  CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
  strftime(d, '%B') AS month_name, CAST(weekofyear(d) AS INTEGER) AS week_of_year, strftime(d, '%A') AS day_name,
  2 AS shift_number
  FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) t(d)), fb AS (SELECT *, CAST(strftime(timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_key FROM barge_loading_events)
SELECT fb.*, b.barge_name, b.owner, b.max_capacity_ton AS barge_capacity_ton, b.vessel_type, j.jetty_name, j.location AS jetty_location,
  j.conveyor_count, j.max_loading_rate_tph, cal.full_date
FROM fb LEFT JOIN dim_barge b ON fb.barge_id = b.barge_id LEFT JOIN dim_jetty j ON fb.jetty_id = j.jetty_id LEFT JOIN cal ON fb.date_key = cal.date_key
