WITH cal AS (SELECT CAST(d AS DATE) AS full_date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
  CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
  strftime(d, '%B') AS month_name, CAST(weekofyear(d) AS INTEGER) AS week_of_year, strftime(d, '%A') AS day_name,
  2 AS shift_number
  FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) t(d)), d AS (SELECT cal.year, cal.month, cal.week_of_year, cal.day,
    sum(CASE WHEN h.status = 'unloaded' THEN h.payload_ton::DECIMAL(28,8) END) AS tons, count(*) FILTER (WHERE h.status = 'unloaded') AS trips
  FROM hauling_events h JOIN cal ON CAST(strftime(h.timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) = cal.date_key GROUP BY 1, 2, 3, 4)
SELECT year, month, week_of_year, day, CAST(grouping(day) + grouping(week_of_year) + grouping(month) + grouping(year) AS INTEGER) AS level,
  CASE WHEN sum(trips) > 0 THEN sum(tons)::DOUBLE END AS total_tonnage, CASE WHEN sum(trips) > 0 THEN CAST(sum(trips) AS BIGINT) END AS total_trips,
  CASE WHEN sum(trips) > 0 THEN sum(tons)::DOUBLE / sum(trips) ELSE 0.0 END AS avg_payload_per_trip
FROM d GROUP BY ROLLUP (year, month, week_of_year, day)
