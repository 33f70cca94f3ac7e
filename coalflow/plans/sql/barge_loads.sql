WITH lr AS (SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS ps FROM barge_loading_events
        WHERE status IN ('waiting', 'loading', 'loaded', 'departed')
        WINDOW w AS (PARTITION BY barge_id ORDER BY timestamp, jetty_id ASC NULLS FIRST, loading_rate_tph ASC NULLS FIRST, loaded_tonnage ASC NULLS FIRST, target_tonnage ASC NULLS FIRST, status ASC NULLS FIRST, eta_completion ASC NULLS FIRST)),
ls2 AS (SELECT *, sum(CASE WHEN rn = 1 OR (ps IN ('loaded', 'departed') AND status IN ('waiting', 'loading')) THEN 1 ELSE 0 END)
        OVER (PARTITION BY barge_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS load_no FROM lr),
loads AS (SELECT barge_id, CAST(load_no AS INTEGER) AS load_no, min(timestamp) AS start_time, max(timestamp) AS end_time,
        (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 3600000000.0 AS duration_hours,
        arg_min(jetty_id, rn) FILTER (WHERE jetty_id IS NOT NULL) AS jetty_id, max(loaded_tonnage) AS peak_tonnage,
        bool_or(status IN ('loaded', 'departed')) AS completed, max(target_tonnage) AS target_tonnage,
        sum(loaded_tonnage::DECIMAL(28,8)) AS sum_loaded, sum(target_tonnage::DECIMAL(28,8)) AS sum_target
      FROM ls2 GROUP BY barge_id, load_no)
SELECT barge_id, load_no, start_time, end_time, duration_hours, jetty_id, peak_tonnage, completed FROM loads
