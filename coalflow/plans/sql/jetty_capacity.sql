WITH a AS (SELECT jetty_id, count(*) AS n FROM (SELECT * FROM barge_loading_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY barge_id ORDER BY timestamp DESC, jetty_id DESC NULLS LAST, loading_rate_tph DESC NULLS LAST, loaded_tonnage DESC NULLS LAST, target_tonnage DESC NULLS LAST, status DESC NULLS LAST, eta_completion DESC NULLS LAST) = 1) l WHERE status IS DISTINCT FROM 'departed' GROUP BY jetty_id)
SELECT j.jetty_id, j.jetty_name, j.conveyor_count, coalesce(a.n, 0) AS assigned_barges,
  CASE WHEN j.conveyor_count = 0 THEN NULL ELSE coalesce(a.n, 0) / j.conveyor_count END AS barges_per_conveyor
FROM dim_jetty j LEFT JOIN a ON j.jetty_id = a.jetty_id
