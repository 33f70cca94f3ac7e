SELECT barge_id, jetty_id, status, loaded_tonnage, target_tonnage, loading_rate_tph, eta_completion, (CASE WHEN (target_tonnage) IS NULL OR (target_tonnage) = 0 OR (loaded_tonnage * 100) IS NULL THEN NULL WHEN ((loaded_tonnage * 100)::DECIMAL(38,8) * 100000000)::HUGEINT * 1 >= 0 THEN ((((loaded_tonnage * 100)::DECIMAL(38,8) * 100000000)::HUGEINT * 1 * 2 + abs(((target_tonnage)::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((target_tonnage)::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((target_tonnage)::DECIMAL(38,8) * 100000000)::HUGEINT) / 1.0 ELSE -((-((loaded_tonnage * 100)::DECIMAL(38,8) * 100000000)::HUGEINT * 1 * 2 + abs(((target_tonnage)::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((target_tonnage)::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((target_tonnage)::DECIMAL(38,8) * 100000000)::HUGEINT) / 1.0 END) AS progress
FROM (SELECT * FROM barge_loading_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY barge_id ORDER BY timestamp DESC, jetty_id DESC NULLS LAST, loading_rate_tph DESC NULLS LAST, loaded_tonnage DESC NULLS LAST, target_tonnage DESC NULLS LAST, status DESC NULLS LAST, eta_completion DESC NULLS LAST) = 1) l
