SELECT l.barge_id, l.jetty_id, l.status, l.loaded_tonnage, l.target_tonnage, (CASE WHEN (l.target_tonnage) IS NULL OR (l.target_tonnage) = 0 OR (l.loaded_tonnage * 100) IS NULL THEN NULL WHEN ((l.loaded_tonnage * 100)::DECIMAL(38,8) * 100000000)::HUGEINT * 1 >= 0 THEN ((((l.loaded_tonnage * 100)::DECIMAL(38,8) * 100000000)::HUGEINT * 1 * 2 + abs(((l.target_tonnage)::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((l.target_tonnage)::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((l.target_tonnage)::DECIMAL(38,8) * 100000000)::HUGEINT) / 1.0 ELSE -((-((l.loaded_tonnage * 100)::DECIMAL(38,8) * 100000000)::HUGEINT * 1 * 2 + abs(((l.target_tonnage)::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((l.target_tonnage)::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((l.target_tonnage)::DECIMAL(38,8) * 100000000)::HUGEINT) / 1.0 END) AS progress,
  l.loading_rate_tph, b.barge_name, j.jetty_name
FROM (SELECT * FROM barge_loading_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY barge_id ORDER BY timestamp DESC, jetty_id DESC NULLS LAST, loading_rate_tph DESC NULLS LAST, loaded_tonnage DESC NULLS LAST, target_tonnage DESC NULLS LAST, status DESC NULLS LAST, eta_completion DESC NULLS LAST) = 1) l LEFT JOIN dim_barge b ON l.barge_id = b.barge_id LEFT JOIN dim_jetty j ON l.jetty_id = j.jetty_id
