WITH fb AS (SELECT *, CAST(strftime(timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_key FROM barge_loading_events),
shm AS (SELECT CASE WHEN sum(target_tonnage::DECIMAL(28,8)) IS NULL OR sum(target_tonnage::DECIMAL(28,8)) = 0 THEN 0.0
          ELSE sum(loaded_tonnage::DECIMAL(28,8))::DOUBLE / sum(target_tonnage::DECIMAL(28,8))::DOUBLE END AS loading_efficiency,
        sum(loading_rate_tph::DECIMAL(28,8)) FILTER (WHERE status = 'loading')::DOUBLE / count(loading_rate_tph) FILTER (WHERE status = 'loading') AS avg_loading_rate,
        CASE WHEN count(DISTINCT barge_id) FILTER (WHERE status IN ('loaded', 'departed')) > 0 THEN count(DISTINCT barge_id) FILTER (WHERE status IN ('loaded', 'departed')) END AS barges_completed,
        sum(loaded_tonnage::DECIMAL(28,8)) FILTER (WHERE status IN ('loaded', 'departed'))::DOUBLE AS total_shipped_raw,
        count(*) FILTER (WHERE status IN ('loaded', 'departed')) AS done_rows,
        sum((CAST(floor(epoch_us(eta_completion) / 3600000000) AS BIGINT) - CAST(floor(epoch_us(timestamp) / 3600000000) AS BIGINT))) FILTER (WHERE status = 'waiting' AND eta_completion IS NOT NULL)::DOUBLE / count(*) FILTER (WHERE status = 'waiting' AND eta_completion IS NOT NULL) AS avg_barge_wait
      FROM fb )
SELECT CASE WHEN done_rows > 0 THEN total_shipped_raw END AS total_shipped, barges_completed, avg_loading_rate, avg_barge_wait FROM shm
