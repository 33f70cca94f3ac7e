SELECT 'SLOW_LOADING' AS rule, 'barge' AS entity_type, barge_id AS entity_id, timestamp, loading_rate_tph AS value,
  'WARNING' AS severity, 'Barge ' || barge_id || ' is loading at ' || CAST(loading_rate_tph AS VARCHAR) || ' t/h' AS message FROM (SELECT * FROM barge_loading_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00') WHERE status = 'loading' AND loading_rate_tph < 700
