WITH feeds AS (SELECT s.stockpile_id, j.jetty_id FROM dim_stockpile s JOIN dim_jetty j ON s.location = j.location),
p AS (SELECT b.barge_id, b.timestamp, b.jetty_id, b.status, f.stockpile_id FROM barge_loading_events b LEFT JOIN feeds f ON b.jetty_id = f.jetty_id),
u AS (SELECT stockpile_id AS k, timestamp AS t, 0 AS kind, level_percentage, estimated_tonnage, max_capacity_ton, coal_quality, temperature_celsius,
        NULL::VARCHAR AS barge_id, NULL::VARCHAR AS jetty_id, NULL::VARCHAR AS status FROM stockpile_events
      UNION ALL SELECT stockpile_id, timestamp, 1, NULL, NULL, NULL, NULL, NULL, barge_id, jetty_id, status FROM p WHERE stockpile_id IS NOT NULL),
c AS (SELECT *, last_value(CASE WHEN kind = 0 THEN struct_pack(st := t, lv := level_percentage) END IGNORE NULLS) OVER (PARTITION BY k
        ORDER BY t, kind, level_percentage NULLS FIRST, estimated_tonnage NULLS FIRST, max_capacity_ton NULLS FIRST, coal_quality NULLS FIRST,
        temperature_celsius NULLS FIRST ROWS UNBOUNDED PRECEDING) AS found FROM u)
SELECT barge_id, t AS timestamp, jetty_id, status, k AS stockpile_id, found.st AS stock_time, found.lv AS level_percentage FROM c WHERE kind = 1
UNION ALL SELECT barge_id, timestamp, jetty_id, status, NULL, NULL, NULL FROM p WHERE stockpile_id IS NULL
