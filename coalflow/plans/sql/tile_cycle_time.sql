WITH u AS (SELECT DISTINCT truck_id, timestamp FROM hauling_events WHERE cycle_phase = 'unloaded'),
c AS (SELECT truck_id, timestamp,
        epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY truck_id ORDER BY timestamp)) AS gap_us
      FROM u),
fh AS (SELECT h.*, CAST(strftime(h.timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_key,
         CASE WHEN h.cycle_phase = 'unloaded' THEN (CASE WHEN (60000000) IS NULL OR (60000000) = 0 OR (c.gap_us) IS NULL THEN NULL WHEN ((c.gap_us)::DECIMAL(38,8) * 100000000)::HUGEINT * 10 >= 0 THEN ((((c.gap_us)::DECIMAL(38,8) * 100000000)::HUGEINT * 10 * 2 + abs(((60000000)::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((60000000)::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((60000000)::DECIMAL(38,8) * 100000000)::HUGEINT) / 10.0 ELSE -((-((c.gap_us)::DECIMAL(38,8) * 100000000)::HUGEINT * 10 * 2 + abs(((60000000)::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((60000000)::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((60000000)::DECIMAL(38,8) * 100000000)::HUGEINT) / 10.0 END) END AS cycle_time_minutes
       FROM hauling_events h LEFT JOIN c ON h.truck_id = c.truck_id AND h.timestamp = c.timestamp)
SELECT (CASE WHEN (count(cycle_time_minutes)) IS NULL OR (count(cycle_time_minutes)) = 0 OR (sum(cycle_time_minutes::DECIMAL(28,8))) IS NULL THEN NULL WHEN ((sum(cycle_time_minutes::DECIMAL(28,8)))::DECIMAL(38,8) * 100000000)::HUGEINT * 1 >= 0 THEN ((((sum(cycle_time_minutes::DECIMAL(28,8)))::DECIMAL(38,8) * 100000000)::HUGEINT * 1 * 2 + abs(((count(cycle_time_minutes))::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((count(cycle_time_minutes))::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((count(cycle_time_minutes))::DECIMAL(38,8) * 100000000)::HUGEINT) / 1.0 ELSE -((-((sum(cycle_time_minutes::DECIMAL(28,8)))::DECIMAL(38,8) * 100000000)::HUGEINT * 1 * 2 + abs(((count(cycle_time_minutes))::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((count(cycle_time_minutes))::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((count(cycle_time_minutes))::DECIMAL(38,8) * 100000000)::HUGEINT) / 1.0 END) AS avg_cycle_time FROM fh
WHERE timestamp > TIMESTAMPTZ '2025-06-13 18:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' AND cycle_time_minutes IS NOT NULL
