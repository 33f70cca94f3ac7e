WITH c AS (SELECT sum(max_capacity_ton::DECIMAL(28,8))::DOUBLE AS total_capacity_ton FROM dim_barge),
r AS (SELECT sum(max_loading_rate_tph::DECIMAL(28,8))::DOUBLE AS total_rate_tph FROM dim_jetty)
SELECT total_capacity_ton, total_rate_tph, CASE WHEN total_rate_tph IS NULL OR total_rate_tph = 0 THEN NULL ELSE total_capacity_ton / total_rate_tph END AS hours_to_load_all,
  CASE WHEN total_rate_tph + 1000.0 = 0 THEN NULL ELSE total_capacity_ton / (total_rate_tph + 1000.0) END AS hours_with_new_jetty FROM c, r
