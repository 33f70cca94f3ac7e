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
      FROM ls2 GROUP BY barge_id, load_no),
fl AS (SELECT r.origin, r.destination, sum(h.payload_ton::DECIMAL(28,8)) AS t FROM hauling_events h JOIN dim_route r ON h.route = r.route_name
       WHERE h.status = 'unloaded' GROUP BY 1, 2),
hin AS (SELECT destination AS location, sum(t) AS t FROM fl GROUP BY 1),
hout AS (SELECT origin AS location, sum(t) AS t FROM fl GROUP BY 1),
bo AS (SELECT j.location, sum(l.peak_tonnage::DECIMAL(28,8)) AS t FROM loads l JOIN dim_jetty j ON l.jetty_id = j.jetty_id WHERE l.completed GROUP BY 1),
pp AS (SELECT s.stockpile_id, coalesce(hin.t, 0) AS i, coalesce(hout.t, 0) AS o, coalesce(bo.t, 0) AS b FROM dim_stockpile s
       LEFT JOIN hin ON s.location = hin.location LEFT JOIN hout ON s.location = hout.location LEFT JOIN bo ON s.location = bo.location),
al AS (SELECT * FROM pp UNION ALL SELECT NULL, sum(i), sum(o), sum(b) FROM pp)
SELECT stockpile_id, i::DOUBLE AS hauled_in, o::DOUBLE AS hauled_out, b::DOUBLE AS barged_out, (i - o - b)::DOUBLE AS net,
  CASE WHEN i = 0 THEN NULL ELSE (o + b)::DOUBLE / i::DOUBLE END AS ratio FROM al
