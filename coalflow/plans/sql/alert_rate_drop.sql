WITH r AS (SELECT *, lag(status) OVER w AS ps, lag(loading_rate_tph) OVER w AS pr FROM barge_loading_events
  WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' WINDOW w AS (PARTITION BY barge_id ORDER BY timestamp, jetty_id ASC NULLS FIRST, loading_rate_tph ASC NULLS FIRST, loaded_tonnage ASC NULLS FIRST, target_tonnage ASC NULLS FIRST, status ASC NULLS FIRST, eta_completion ASC NULLS FIRST))
SELECT 'RATE_DROP' AS rule, 'barge' AS entity_type, barge_id AS entity_id, timestamp, (pr - loading_rate_tph) / pr AS value,
  'WARNING' AS severity, 'Barge ' || barge_id || ' loading rate fell from ' || CAST(pr AS VARCHAR) || ' to ' || CAST(loading_rate_tph AS VARCHAR) || ' t/h' AS message
FROM r WHERE status = 'loading' AND ps = 'loading' AND loading_rate_tph IS NOT NULL AND pr IS NOT NULL AND pr > 0
  AND (pr::DECIMAL(28,8) - loading_rate_tph::DECIMAL(28,8)) >= 0.4 * pr::DECIMAL(28,8)
