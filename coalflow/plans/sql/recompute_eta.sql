WITH d AS (SELECT barge_id, timestamp, eta_completion,
  make_timestamptz(epoch_us(timestamp) + CAST(floor((CASE WHEN target_tonnage - loaded_tonnage IS NOT NULL THEN greatest(0.0, target_tonnage - loaded_tonnage) END)::DECIMAL(20,6) * 3600000000
     / (CASE WHEN loading_rate_tph > 0 THEN loading_rate_tph ELSE 900.0 END)::DECIMAL(20,6)) AS BIGINT)) AS derived_eta
  FROM barge_loading_events)
SELECT *, (epoch_us(eta_completion) - epoch_us(derived_eta)) / 1000000.0 AS eta_gap_seconds FROM d
