WITH r AS (SELECT *, row_number() OVER w AS rn, lag(level_percentage) OVER w AS pv FROM stockpile_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
        WINDOW w AS (PARTITION BY stockpile_id ORDER BY timestamp, level_percentage ASC NULLS FIRST, estimated_tonnage ASC NULLS FIRST, max_capacity_ton ASC NULLS FIRST, coal_quality ASC NULLS FIRST, temperature_celsius ASC NULLS FIRST)),
s AS (SELECT *, sum(CASE WHEN rn = 1 OR pv IS DISTINCT FROM level_percentage THEN 1 ELSE 0 END)
        OVER (PARTITION BY stockpile_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS seg FROM r),
g AS (SELECT stockpile_id, seg, max(level_percentage) AS level_percentage, min(timestamp) AS run_start, count(*) AS readings FROM s GROUP BY stockpile_id, seg),
runs AS (SELECT stockpile_id, level_percentage, run_start, coalesce(lead(run_start) OVER (PARTITION BY stockpile_id ORDER BY seg), TIMESTAMPTZ '2025-06-14 18:00:00+00') AS run_end,
           readings, lead(run_start) OVER (PARTITION BY stockpile_id ORDER BY seg) IS NULL AS is_open FROM g)
SELECT 'STUCK_SENSOR' AS rule, 'stockpile' AS entity_type, stockpile_id AS entity_id, run_start AS timestamp, (epoch_us(run_end) - epoch_us(run_start)) / 3600000000.0 AS value,
  'WARNING' AS severity, 'Stockpile ' || stockpile_id || ' level stuck at ' || CAST(level_percentage AS VARCHAR) || '% for ' || CAST(floor((epoch_us(run_end) - epoch_us(run_start)) / 60000000) AS BIGINT) || ' minutes' AS message
FROM runs WHERE level_percentage IS NOT NULL AND (epoch_us(run_end) - epoch_us(run_start)) > 21600000000
