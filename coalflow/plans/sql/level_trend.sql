SELECT to_timestamp(floor(epoch_us(timestamp) / 3600000000) * 3600) AS hour, stockpile_id, (CASE WHEN (count(level_percentage)) IS NULL OR (count(level_percentage)) = 0 OR (sum(level_percentage::DECIMAL(28,8))) IS NULL THEN NULL WHEN ((sum(level_percentage::DECIMAL(28,8)))::DECIMAL(38,8) * 100000000)::HUGEINT * 10 >= 0 THEN ((((sum(level_percentage::DECIMAL(28,8)))::DECIMAL(38,8) * 100000000)::HUGEINT * 10 * 2 + abs(((count(level_percentage))::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((count(level_percentage))::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((count(level_percentage))::DECIMAL(38,8) * 100000000)::HUGEINT) / 10.0 ELSE -((-((sum(level_percentage::DECIMAL(28,8)))::DECIMAL(38,8) * 100000000)::HUGEINT * 10 * 2 + abs(((count(level_percentage))::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((count(level_percentage))::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((count(level_percentage))::DECIMAL(38,8) * 100000000)::HUGEINT) / 10.0 END) AS avg_level
FROM stockpile_events WHERE timestamp > TIMESTAMPTZ '2025-06-13 18:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' GROUP BY 1, 2 ORDER BY 1, 2
