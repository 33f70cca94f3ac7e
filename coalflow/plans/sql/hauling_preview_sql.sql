SELECT * FROM hauling_events ORDER BY timestamp DESC, truck_id NULLS FIRST, latitude NULLS FIRST,
  longitude NULLS FIRST, speed_kmh NULLS FIRST, payload_ton NULLS FIRST, status NULLS FIRST,
  route NULLS FIRST, cycle_phase NULLS FIRST LIMIT 10
