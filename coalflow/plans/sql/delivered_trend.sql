SELECT to_timestamp(floor(epoch_us(timestamp) / 600000000) * 600) AS bucket_start, coalesce(sum(payload_ton::DECIMAL(28,8))::DOUBLE, 0.0) AS tons, count(*) AS trips
FROM hauling_events WHERE timestamp > TIMESTAMPTZ '2025-06-14 17:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' AND status = 'unloaded' GROUP BY 1
