WITH u AS (SELECT DISTINCT truck_id, timestamp FROM hauling_events WHERE cycle_phase = 'unloaded'),
c AS (SELECT truck_id, timestamp,
        epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY truck_id ORDER BY timestamp)) AS gap_us
      FROM u),
fh AS (SELECT h.*, CAST(strftime(h.timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_key,
         CASE WHEN h.cycle_phase = 'unloaded' THEN (CASE WHEN (60000000) IS NULL OR (60000000) = 0 OR (c.gap_us) IS NULL THEN NULL WHEN ((c.gap_us)::DECIMAL(38,8) * 100000000)::HUGEINT * 10 >= 0 THEN ((((c.gap_us)::DECIMAL(38,8) * 100000000)::HUGEINT * 10 * 2 + abs(((60000000)::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((60000000)::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((60000000)::DECIMAL(38,8) * 100000000)::HUGEINT) / 10.0 ELSE -((-((c.gap_us)::DECIMAL(38,8) * 100000000)::HUGEINT * 10 * 2 + abs(((60000000)::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((60000000)::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((60000000)::DECIMAL(38,8) * 100000000)::HUGEINT) / 10.0 END) END AS cycle_time_minutes
       FROM hauling_events h LEFT JOIN c ON h.truck_id = c.truck_id AND h.timestamp = c.timestamp), pt AS (SELECT truck_id, sum(CASE WHEN status = 'unloaded' THEN payload_ton::DECIMAL(28,8) END) AS tons,
        count(*) FILTER (WHERE status = 'unloaded') AS trips, sum(cycle_time_minutes::DECIMAL(28,8)) AS cs, count(cycle_time_minutes) AS cn,
        bool_or(status IS DISTINCT FROM 'idle') AS act, bool_or(status = 'idle') AS idl FROM fh GROUP BY truck_id),
hm AS (SELECT CASE WHEN sum(trips) > 0 THEN sum(tons)::DOUBLE END AS total_tonnage,
        CASE WHEN sum(trips) > 0 THEN CAST(sum(trips) AS BIGINT) END AS total_trips,
        CASE WHEN sum(trips) > 0 THEN sum(tons)::DOUBLE / sum(trips) ELSE 0.0 END AS avg_payload_per_trip,
        CASE WHEN sum(cn) > 0 THEN sum(cs)::DOUBLE / sum(cn) END AS avg_cycle_time,
        CASE WHEN sum(trips) > 0 THEN sum(tons)::DOUBLE / 15000.0 END AS tonnage_vs_target,
        CASE WHEN count(*) FILTER (WHERE act) > 0 THEN count(*) FILTER (WHERE act) END AS active_trucks,
        CASE WHEN count(*) FILTER (WHERE idl) > 0 THEN count(*) FILTER (WHERE idl) END AS idle_trucks,
        CASE WHEN count(*) FILTER (WHERE act) > 0 THEN count(*) FILTER (WHERE act) / count(*) ELSE 0.0 END AS truck_utilization
      FROM pt )
SELECT active_trucks, idle_trucks, truck_utilization, avg_cycle_time FROM hm
