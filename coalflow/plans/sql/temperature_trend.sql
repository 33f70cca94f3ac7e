SELECT to_timestamp(floor(epoch_us(timestamp) / 1800000000) * 1800) AS bucket_start, (CASE WHEN (count(temperature_celsius)) IS NULL OR (count(temperature_celsius)) = 0 OR (sum(temperature_celsius::DECIMAL(28,8))) IS NULL THEN NULL WHEN ((sum(temperature_celsius::DECIMAL(28,8)))::DECIMAL(38,8) * 100000000)::HUGEINT * 10 >= 0 THEN ((((sum(temperature_celsius::DECIMAL(28,8)))::DECIMAL(38,8) * 100000000)::HUGEINT * 10 * 2 + abs(((count(temperature_celsius))::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((count(temperature_celsius))::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((count(temperature_celsius))::DECIMAL(38,8) * 100000000)::HUGEINT) / 10.0 ELSE -((-((sum(temperature_celsius::DECIMAL(28,8)))::DECIMAL(38,8) * 100000000)::HUGEINT * 10 * 2 + abs(((count(temperature_celsius))::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((count(temperature_celsius))::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((count(temperature_celsius))::DECIMAL(38,8) * 100000000)::HUGEINT) / 10.0 END) AS avg_temperature
FROM stockpile_events WHERE stockpile_id = 'SP-CROM' AND timestamp > TIMESTAMPTZ '2025-06-14 12:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
GROUP BY 1
