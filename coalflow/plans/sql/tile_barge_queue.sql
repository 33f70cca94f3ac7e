WITH l AS (SELECT * FROM barge_loading_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY barge_id ORDER BY timestamp DESC, jetty_id DESC NULLS LAST, loading_rate_tph DESC NULLS LAST, loaded_tonnage DESC NULLS LAST, target_tonnage DESC NULLS LAST, status DESC NULLS LAST, eta_completion DESC NULLS LAST) = 1),
w AS (SELECT jetty_id, count(*) AS n FROM l WHERE status = 'waiting' AND jetty_id IS NOT NULL GROUP BY jetty_id)
SELECT l.barge_id, l.jetty_id, l.status,
  (CASE WHEN (3600000000) IS NULL OR (3600000000) = 0 OR (epoch_us(l.eta_completion) - epoch_us(TIMESTAMPTZ '2025-06-14 18:00:00+00')) IS NULL THEN NULL WHEN ((epoch_us(l.eta_completion) - epoch_us(TIMESTAMPTZ '2025-06-14 18:00:00+00'))::DECIMAL(38,8) * 100000000)::HUGEINT * 10 >= 0 THEN ((((epoch_us(l.eta_completion) - epoch_us(TIMESTAMPTZ '2025-06-14 18:00:00+00'))::DECIMAL(38,8) * 100000000)::HUGEINT * 10 * 2 + abs(((3600000000)::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((3600000000)::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((3600000000)::DECIMAL(38,8) * 100000000)::HUGEINT) / 10.0 ELSE -((-((epoch_us(l.eta_completion) - epoch_us(TIMESTAMPTZ '2025-06-14 18:00:00+00'))::DECIMAL(38,8) * 100000000)::HUGEINT * 10 * 2 + abs(((3600000000)::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((3600000000)::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((3600000000)::DECIMAL(38,8) * 100000000)::HUGEINT) / 10.0 END) AS hours_to_eta,
  l.loading_rate_tph / 1000.0 AS rate_vs_target,
  CASE WHEN l.jetty_id IS NULL THEN 0 ELSE coalesce(w.n, 0) END AS waiting_at_jetty
FROM l LEFT JOIN w ON l.jetty_id = w.jetty_id
