WITH r AS (SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS pv FROM hauling_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
        WINDOW w AS (PARTITION BY truck_id ORDER BY timestamp, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, speed_kmh ASC NULLS FIRST, payload_ton ASC NULLS FIRST, status ASC NULLS FIRST, route ASC NULLS FIRST, cycle_phase ASC NULLS FIRST)),
s AS (SELECT *, sum(CASE WHEN rn = 1 OR pv IS DISTINCT FROM status THEN 1 ELSE 0 END)
        OVER (PARTITION BY truck_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS seg FROM r),
g AS (SELECT truck_id, seg, max(status) AS status, min(timestamp) AS run_start, count(*) AS readings FROM s GROUP BY truck_id, seg),
runs AS (SELECT truck_id, status, run_start, coalesce(lead(run_start) OVER (PARTITION BY truck_id ORDER BY seg), TIMESTAMPTZ '2025-06-14 18:00:00+00') AS run_end,
           readings, lead(run_start) OVER (PARTITION BY truck_id ORDER BY seg) IS NULL AS is_open FROM g)
SELECT 'IDLE_TRUCK' AS rule, 'truck' AS entity_type, truck_id AS entity_id, run_start AS timestamp, (epoch_us(run_end) - epoch_us(run_start)) / 60000000.0 AS value,
  'WARNING' AS severity, 'Truck ' || truck_id || ' idle for ' || CAST(floor((epoch_us(run_end) - epoch_us(run_start)) / 60000000) AS BIGINT) || ' minutes' AS message
FROM runs WHERE status = 'idle' AND (epoch_us(run_end) - epoch_us(run_start)) > 1800000000
