SELECT route, (CASE WHEN (count(speed_kmh)) IS NULL OR (count(speed_kmh)) = 0 OR (sum(speed_kmh::DECIMAL(28,8))) IS NULL THEN NULL WHEN ((sum(speed_kmh::DECIMAL(28,8)))::DECIMAL(38,8) * 100000000)::HUGEINT * 10 >= 0 THEN ((((sum(speed_kmh::DECIMAL(28,8)))::DECIMAL(38,8) * 100000000)::HUGEINT * 10 * 2 + abs(((count(speed_kmh))::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((count(speed_kmh))::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((count(speed_kmh))::DECIMAL(38,8) * 100000000)::HUGEINT) / 10.0 ELSE -((-((sum(speed_kmh::DECIMAL(28,8)))::DECIMAL(38,8) * 100000000)::HUGEINT * 10 * 2 + abs(((count(speed_kmh))::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((count(speed_kmh))::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((count(speed_kmh))::DECIMAL(38,8) * 100000000)::HUGEINT) / 10.0 END) AS avg_speed FROM hauling_events
WHERE timestamp > TIMESTAMPTZ '2025-06-13 18:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' AND speed_kmh > 0 GROUP BY route ORDER BY avg_speed DESC
