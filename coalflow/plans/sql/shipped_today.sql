SELECT coalesce(sum(loaded_tonnage::DECIMAL(28,8))::DOUBLE, 0.0) AS total_shipped, count(DISTINCT barge_id) AS barge_count
FROM barge_loading_events WHERE timestamp > TIMESTAMPTZ '2025-06-13 18:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' AND status IN ('loaded', 'departed')
