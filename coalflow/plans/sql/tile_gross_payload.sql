SELECT to_timestamp(floor(epoch_us(timestamp) / 3600000000) * 3600) AS hour, coalesce(sum(payload_ton::DECIMAL(28,8))::DOUBLE, 0.0) AS gross_payload, count(*) AS readings
FROM hauling_events WHERE timestamp > TIMESTAMPTZ '2025-06-13 18:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' GROUP BY 1
