WITH r AS (SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS pv FROM barge_loading_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
        WINDOW w AS (PARTITION BY barge_id ORDER BY timestamp, jetty_id ASC NULLS FIRST, loading_rate_tph ASC NULLS FIRST, loaded_tonnage ASC NULLS FIRST, target_tonnage ASC NULLS FIRST, status ASC NULLS FIRST, eta_completion ASC NULLS FIRST)),
s AS (SELECT *, sum(CASE WHEN rn = 1 OR pv IS DISTINCT FROM status THEN 1 ELSE 0 END)
        OVER (PARTITION BY barge_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS seg FROM r),
g AS (SELECT barge_id, seg, max(status) AS status, min(timestamp) AS run_start, count(*) AS readings FROM s GROUP BY barge_id, seg),
runs AS (SELECT barge_id, status, run_start, coalesce(lead(run_start) OVER (PARTITION BY barge_id ORDER BY seg), TIMESTAMPTZ '2025-06-14 18:00:00+00') AS run_end,
           readings, lead(run_start) OVER (PARTITION BY barge_id ORDER BY seg) IS NULL AS is_open FROM g)
SELECT 'BARGE_WAIT' AS rule, 'barge' AS entity_type, barge_id AS entity_id, run_start AS timestamp, (epoch_us(run_end) - epoch_us(run_start)) / 3600000000.0 AS value,
  'WARNING' AS severity, 'Barge ' || barge_id || ' waiting for ' || CAST(floor((epoch_us(run_end) - epoch_us(run_start)) / 60000000) AS BIGINT) || ' minutes' AS message
FROM runs WHERE status = 'waiting' AND (epoch_us(run_end) - epoch_us(run_start)) > 14400000000
