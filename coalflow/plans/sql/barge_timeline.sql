SELECT timestamp, status, loaded_tonnage, loading_rate_tph FROM barge_loading_events
WHERE barge_id = 'BG-00001' AND timestamp > TIMESTAMPTZ '2025-06-14 16:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' ORDER BY timestamp
