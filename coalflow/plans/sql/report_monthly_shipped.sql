SELECT CAST(year(CAST(e.timestamp AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS year, CAST(month(CAST(e.timestamp AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS month,
  b.barge_name, coalesce(sum(e.loaded_tonnage::DECIMAL(28,8))::DOUBLE, 0.0) AS total_shipped
FROM barge_loading_events e LEFT JOIN dim_barge b ON e.barge_id = b.barge_id
WHERE e.timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' AND e.timestamp >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND e.status IN ('loaded', 'departed') GROUP BY 1, 2, 3
