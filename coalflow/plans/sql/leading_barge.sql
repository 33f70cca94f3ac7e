SELECT barge_id, status, loaded_tonnage, target_tonnage, loaded_tonnage / target_tonnage * 100.0 AS progress
FROM (SELECT * FROM barge_loading_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY barge_id ORDER BY timestamp DESC, jetty_id DESC NULLS LAST, loading_rate_tph DESC NULLS LAST, loaded_tonnage DESC NULLS LAST, target_tonnage DESC NULLS LAST, status DESC NULLS LAST, eta_completion DESC NULLS LAST) = 1) l WHERE target_tonnage IS NOT NULL AND target_tonnage <> 0 AND loaded_tonnage IS NOT NULL
ORDER BY progress DESC, barge_id LIMIT 1
