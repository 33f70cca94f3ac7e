WITH h AS (SELECT coalesce(sum(payload_ton::DECIMAL(28,8))::DOUBLE, 0.0) / 18.0 AS v FROM hauling_events WHERE timestamp >= TIMESTAMPTZ '2025-06-14 00:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' AND status = 'unloaded'),
sp AS (SELECT estimated_tonnage, lag(estimated_tonnage) OVER (PARTITION BY stockpile_id ORDER BY timestamp, level_percentage ASC NULLS FIRST, estimated_tonnage ASC NULLS FIRST, max_capacity_ton ASC NULLS FIRST, coal_quality ASC NULLS FIRST, temperature_celsius ASC NULLS FIRST) AS prev
       FROM stockpile_events WHERE timestamp >= TIMESTAMPTZ '2025-06-14 00:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' AND estimated_tonnage IS NOT NULL),
s AS (SELECT coalesce(sum(CASE WHEN prev > estimated_tonnage THEN (prev - estimated_tonnage)::DECIMAL(28,8) END)::DOUBLE, 0.0) / 18.0 AS v FROM sp),
b AS (SELECT avg(loading_rate_tph::DECIMAL(28,8))::DOUBLE AS v FROM barge_loading_events WHERE timestamp >= TIMESTAMPTZ '2025-06-14 00:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' AND status = 'loading'),
st AS (SELECT 'hauling' AS stage, 0 AS o, v FROM h UNION ALL SELECT 'stockpile_drawdown', 1, v FROM s UNION ALL SELECT 'barge_loading', 2, v FROM b)
SELECT stage, v AS tons_per_hour, v IS NOT NULL AND row_number() OVER (ORDER BY v NULLS LAST, o) = 1 AS is_bottleneck FROM st
