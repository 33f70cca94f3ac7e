WITH pt AS (SELECT truck_id, sum(CASE WHEN status = 'unloaded' THEN payload_ton::DECIMAL(28,8) END) AS tons,
        count(*) FILTER (WHERE status = 'unloaded') AS trips, sum(cycle_time_minutes::DECIMAL(28,8)) AS cs, count(cycle_time_minutes) AS cn,
        bool_or(status IS DISTINCT FROM 'idle') AS act, bool_or(status = 'idle') AS idl FROM (SELECT *, NULL::DOUBLE AS cycle_time_minutes FROM hauling_events WHERE timestamp >= TIMESTAMPTZ '2025-06-14 00:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00') GROUP BY truck_id),
hm AS (SELECT CASE WHEN sum(trips) > 0 THEN sum(tons)::DOUBLE END AS total_tonnage,
        CASE WHEN sum(trips) > 0 THEN CAST(sum(trips) AS BIGINT) END AS total_trips,
        CASE WHEN sum(trips) > 0 THEN sum(tons)::DOUBLE / sum(trips) ELSE 0.0 END AS avg_payload_per_trip,
        CASE WHEN sum(cn) > 0 THEN sum(cs)::DOUBLE / sum(cn) END AS avg_cycle_time,
        CASE WHEN sum(trips) > 0 THEN sum(tons)::DOUBLE / 15000.0 END AS tonnage_vs_target,
        CASE WHEN count(*) FILTER (WHERE act) > 0 THEN count(*) FILTER (WHERE act) END AS active_trucks,
        CASE WHEN count(*) FILTER (WHERE idl) > 0 THEN count(*) FILTER (WHERE idl) END AS idle_trucks,
        CASE WHEN count(*) FILTER (WHERE act) > 0 THEN count(*) FILTER (WHERE act) / count(*) ELSE 0.0 END AS truck_utilization
      FROM pt ),
sh AS (SELECT sum(loaded_tonnage::DECIMAL(28,8))::DOUBLE AS total_shipped FROM barge_loading_events WHERE timestamp >= TIMESTAMPTZ '2025-06-14 00:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' AND status IN ('loaded', 'departed')),
st AS (SELECT sum(estimated_tonnage::DECIMAL(28,8))::DOUBLE AS stock_on_hand, count(*) FILTER (WHERE level_percentage < 30) AS low_stockpiles FROM (SELECT * FROM stockpile_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY stockpile_id ORDER BY timestamp DESC, level_percentage DESC NULLS LAST, estimated_tonnage DESC NULLS LAST, max_capacity_ton DESC NULLS LAST, coal_quality DESC NULLS LAST, temperature_celsius DESC NULLS LAST) = 1) l),
bl AS (SELECT count(*) FILTER (WHERE status = 'loading') AS barges_loading FROM (SELECT * FROM barge_loading_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY barge_id ORDER BY timestamp DESC, jetty_id DESC NULLS LAST, loading_rate_tph DESC NULLS LAST, loaded_tonnage DESC NULLS LAST, target_tonnage DESC NULLS LAST, status DESC NULLS LAST, eta_completion DESC NULLS LAST) = 1) l)
SELECT total_tonnage, tonnage_vs_target, truck_utilization, total_shipped, stock_on_hand, low_stockpiles, barges_loading FROM hm, sh, st, bl
