SELECT count(*) AS moving_trucks, avg(speed_kmh::DECIMAL(28,8))::DOUBLE AS avg_speed FROM (SELECT * FROM hauling_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY timestamp DESC, latitude DESC NULLS LAST, longitude DESC NULLS LAST, speed_kmh DESC NULLS LAST, payload_ton DESC NULLS LAST, status DESC NULLS LAST, route DESC NULLS LAST, cycle_phase DESC NULLS LAST) = 1) l WHERE speed_kmh > 0
