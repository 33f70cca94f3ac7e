WITH rows AS (SELECT *, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS full_date, NULL::DOUBLE AS cycle_time_minutes FROM hauling_events
    WHERE timestamp >= TIMESTAMPTZ '2025-06-13 00:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'),
pt AS (SELECT full_date, truck_id, sum(CASE WHEN status = 'unloaded' THEN payload_ton::DECIMAL(28,8) END) AS tons,
        count(*) FILTER (WHERE status = 'unloaded') AS trips, sum(cycle_time_minutes::DECIMAL(28,8)) AS cs, count(cycle_time_minutes) AS cn,
        bool_or(status IS DISTINCT FROM 'idle') AS act, bool_or(status = 'idle') AS idl FROM rows GROUP BY full_date, truck_id),
hm AS (SELECT full_date, CASE WHEN sum(trips) > 0 THEN sum(tons)::DOUBLE END AS total_tonnage,
        CASE WHEN sum(trips) > 0 THEN CAST(sum(trips) AS BIGINT) END AS total_trips,
        CASE WHEN sum(trips) > 0 THEN sum(tons)::DOUBLE / sum(trips) ELSE 0.0 END AS avg_payload_per_trip,
        CASE WHEN sum(cn) > 0 THEN sum(cs)::DOUBLE / sum(cn) END AS avg_cycle_time,
        CASE WHEN sum(trips) > 0 THEN sum(tons)::DOUBLE / 15000.0 END AS tonnage_vs_target,
        CASE WHEN count(*) FILTER (WHERE act) > 0 THEN count(*) FILTER (WHERE act) END AS active_trucks,
        CASE WHEN count(*) FILTER (WHERE idl) > 0 THEN count(*) FILTER (WHERE idl) END AS idle_trucks,
        CASE WHEN count(*) FILTER (WHERE act) > 0 THEN count(*) FILTER (WHERE act) / count(*) ELSE 0.0 END AS truck_utilization
      FROM pt GROUP BY full_date),
d AS (SELECT * FROM (VALUES (DATE '2025-06-13'), (DATE '2025-06-14')) v(full_date)),
j AS (SELECT d.full_date, hm.total_tonnage, hm.total_trips, coalesce(hm.truck_utilization, 0.0) AS truck_utilization FROM d LEFT JOIN hm ON d.full_date = hm.full_date)
SELECT *, CASE WHEN full_date = DATE '2025-06-14' THEN total_tonnage - lag(total_tonnage) OVER (ORDER BY full_date) END AS tonnage_change,
  CASE WHEN full_date = DATE '2025-06-14' THEN total_trips - lag(total_trips) OVER (ORDER BY full_date) END AS trips_change FROM j
