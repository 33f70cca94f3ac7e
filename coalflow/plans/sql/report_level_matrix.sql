SELECT stockpile_id, avg(level_percentage::DECIMAL(28,8)) FILTER (WHERE CAST(timestamp AT TIME ZONE 'UTC' AS DATE) = DATE '2025-06-08')::DOUBLE AS day_1, avg(level_percentage::DECIMAL(28,8)) FILTER (WHERE CAST(timestamp AT TIME ZONE 'UTC' AS DATE) = DATE '2025-06-09')::DOUBLE AS day_2, avg(level_percentage::DECIMAL(28,8)) FILTER (WHERE CAST(timestamp AT TIME ZONE 'UTC' AS DATE) = DATE '2025-06-10')::DOUBLE AS day_3, avg(level_percentage::DECIMAL(28,8)) FILTER (WHERE CAST(timestamp AT TIME ZONE 'UTC' AS DATE) = DATE '2025-06-11')::DOUBLE AS day_4, avg(level_percentage::DECIMAL(28,8)) FILTER (WHERE CAST(timestamp AT TIME ZONE 'UTC' AS DATE) = DATE '2025-06-12')::DOUBLE AS day_5, avg(level_percentage::DECIMAL(28,8)) FILTER (WHERE CAST(timestamp AT TIME ZONE 'UTC' AS DATE) = DATE '2025-06-13')::DOUBLE AS day_6, avg(level_percentage::DECIMAL(28,8)) FILTER (WHERE CAST(timestamp AT TIME ZONE 'UTC' AS DATE) = DATE '2025-06-14')::DOUBLE AS day_7 FROM stockpile_events
WHERE timestamp >= TIMESTAMPTZ '2025-06-08 00:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' GROUP BY stockpile_id
