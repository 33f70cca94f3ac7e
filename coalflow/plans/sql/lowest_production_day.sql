WITH d AS (SELECT CAST(x AS DATE) AS full_date FROM range(TIMESTAMP '2025-06-08', TIMESTAMP '2025-06-15', INTERVAL 1 DAY) t(x)),
t AS (SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS full_date, sum(payload_ton::DECIMAL(28,8)) AS s FROM hauling_events
      WHERE timestamp >= TIMESTAMPTZ '2025-06-08 00:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' AND status = 'unloaded' GROUP BY 1)
SELECT d.full_date, coalesce(t.s::DOUBLE, 0.0) AS total_tonnage FROM d LEFT JOIN t ON d.full_date = t.full_date
ORDER BY total_tonnage, full_date LIMIT 1
