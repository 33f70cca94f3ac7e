WITH l AS (SELECT barge_id, (CASE WHEN target_tonnage - loaded_tonnage IS NOT NULL THEN greatest(0.0, target_tonnage - loaded_tonnage) END) AS remaining_ton, loading_rate_tph FROM (SELECT * FROM barge_loading_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY barge_id ORDER BY timestamp DESC, jetty_id DESC NULLS LAST, loading_rate_tph DESC NULLS LAST, loaded_tonnage DESC NULLS LAST, target_tonnage DESC NULLS LAST, status DESC NULLS LAST, eta_completion DESC NULLS LAST) = 1) x
  WHERE status = 'loading' AND loading_rate_tph > 0)
SELECT *, remaining_ton / loading_rate_tph AS hours_now, remaining_ton / (loading_rate_tph * 1.2) AS hours_raised,
  remaining_ton / loading_rate_tph - remaining_ton / (loading_rate_tph * 1.2) AS hours_saved FROM l
