WITH u AS (SELECT DISTINCT truck_id, timestamp FROM hauling_events WHERE cycle_phase = 'unloaded'),
c AS (SELECT truck_id, timestamp,
        epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY truck_id ORDER BY timestamp)) AS gap_us
      FROM u),
fh AS (SELECT h.*, CAST(strftime(h.timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_key,
         CASE WHEN h.cycle_phase = 'unloaded' THEN (CASE WHEN (60000000) IS NULL OR (60000000) = 0 OR (c.gap_us) IS NULL THEN NULL WHEN ((c.gap_us)::DECIMAL(38,8) * 100000000)::HUGEINT * 10 >= 0 THEN ((((c.gap_us)::DECIMAL(38,8) * 100000000)::HUGEINT * 10 * 2 + abs(((60000000)::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((60000000)::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((60000000)::DECIMAL(38,8) * 100000000)::HUGEINT) / 10.0 ELSE -((-((c.gap_us)::DECIMAL(38,8) * 100000000)::HUGEINT * 10 * 2 + abs(((60000000)::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((60000000)::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((60000000)::DECIMAL(38,8) * 100000000)::HUGEINT) / 10.0 END) END AS cycle_time_minutes
       FROM hauling_events h LEFT JOIN c ON h.truck_id = c.truck_id AND h.timestamp = c.timestamp),
t AS (SELECT truck_id, avg(cycle_time_minutes::DECIMAL(28,8))::DOUBLE AS avg_cycle_time, count(*) AS cycles FROM fh WHERE cycle_time_minutes IS NOT NULL GROUP BY truck_id)
SELECT CAST(row_number() OVER (ORDER BY avg_cycle_time, truck_id) AS INTEGER) AS rank_no, truck_id, avg_cycle_time, cycles FROM t QUALIFY rank_no <= 5
