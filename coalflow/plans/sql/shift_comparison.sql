SELECT CAST(make_timestamp(epoch_us(timestamp) - 21600000000) AS DATE) AS shift_date, CASE WHEN (epoch_us(timestamp) % 86400000000) // 3600000000 >= 6 AND (epoch_us(timestamp) % 86400000000) // 3600000000 < 18 THEN 1 ELSE 2 END AS shift, coalesce(sum(payload_ton::DECIMAL(28,8))::DOUBLE, 0.0) AS total_tonnage, count(*) AS total_trips
FROM hauling_events WHERE status = 'unloaded' GROUP BY 1, 2
