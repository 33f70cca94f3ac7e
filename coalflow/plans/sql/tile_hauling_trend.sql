SELECT to_timestamp(floor(epoch_us(timestamp) / 60000000) * 60) AS minute, round(sum(payload_ton::DECIMAL(28,8)), 0)::DOUBLE AS tons, count(*) AS trips
FROM hauling_events WHERE timestamp > TIMESTAMPTZ '2025-06-14 17:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' AND payload_ton > 0 GROUP BY 1
