WITH cal AS (SELECT CAST(d AS DATE) AS full_date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
  CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
  strftime(d, '%B') AS month_name, CAST(weekofyear(d) AS INTEGER) AS week_of_year, strftime(d, '%A') AS day_name,
  2 AS shift_number
  FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) t(d))
SELECT cal.full_date, coalesce(sum(h.payload_ton::DECIMAL(28,8))::DOUBLE, 0.0) AS total_tonnage, 15000.0 AS target_tonnage
FROM hauling_events h JOIN cal ON CAST(strftime(h.timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) = cal.date_key WHERE h.status = 'unloaded' GROUP BY cal.full_date
