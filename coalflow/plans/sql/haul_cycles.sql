WITH phased AS (
  SELECT *, replace(regexp_replace(lower(cycle_phase), '[\s\v\x{85}\p{Z}]', '', 'g'), '–', '-') AS phase FROM hauling_events),
-- Of readings at one time, the greatest in its remaining columns counts.
single AS (
  SELECT * FROM phased WHERE phase IN ('loading', 'hauling', 'queuing', 'unloading', 'unloaded', 'returning', 'idle')
  QUALIFY row_number() OVER (PARTITION BY truck_id, timestamp ORDER BY latitude DESC NULLS LAST, longitude DESC NULLS LAST,
    speed_kmh DESC NULLS LAST, payload_ton DESC NULLS LAST, status DESC NULLS LAST, route DESC NULLS LAST, cycle_phase DESC NULLS LAST) = 1),
steps AS (
  SELECT *, epoch_us(lead(timestamp) OVER w) - epoch_us(timestamp) AS gap,
    coalesce(phase <> 'unloaded' AND lag(phase) OVER w = 'unloaded', false) OR lag(phase) OVER w IS NULL AS begins
  FROM single WINDOW w AS (PARTITION BY truck_id ORDER BY timestamp)),
numbered AS (
  SELECT *, CASE WHEN gap <= 1800000000 THEN gap ELSE 0 END / 60000000 AS minutes,
    sum(begins::INT) OVER (PARTITION BY truck_id ORDER BY timestamp) AS cycle
  FROM steps)
SELECT truck_id, CAST(cycle AS INTEGER) AS cycle_no, min(timestamp) AS start_time, max(timestamp) AS end_time,
  arg_min(route, timestamp) FILTER (phase = 'unloaded' AND route IS NOT NULL) AS route,
  arg_min(payload_ton, timestamp) FILTER (phase = 'unloaded' AND payload_ton IS NOT NULL) AS delivered_tons,
  coalesce(sum(minutes) FILTER (phase = 'loading'), 0) AS loading_minutes, coalesce(sum(minutes) FILTER (phase = 'hauling'), 0) AS hauling_minutes,
  coalesce(sum(minutes) FILTER (phase = 'queuing'), 0) AS queuing_minutes,
  coalesce(sum(minutes) FILTER (phase IN ('unloading', 'unloaded')), 0) AS unloading_minutes,
  coalesce(sum(minutes) FILTER (phase = 'returning'), 0) AS returning_minutes, coalesce(sum(minutes) FILTER (phase = 'idle'), 0) AS idle_minutes,
  bool_or(phase = 'unloaded') AS is_complete
FROM numbered GROUP BY truck_id, cycle
