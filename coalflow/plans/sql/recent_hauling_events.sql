SELECT * FROM hauling_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
ORDER BY timestamp DESC, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, speed_kmh ASC NULLS FIRST, payload_ton ASC NULLS FIRST, status ASC NULLS FIRST, route ASC NULLS FIRST, cycle_phase ASC NULLS FIRST, truck_id LIMIT 5
