WITH feeds AS (SELECT s.stockpile_id, j.jetty_id FROM dim_stockpile s JOIN dim_jetty j ON s.location = j.location),
nofeed AS (SELECT s.stockpile_id, j.jetty_id FROM dim_stockpile s, dim_jetty j WHERE s.stockpile_id NOT IN (SELECT stockpile_id FROM feeds)),
pj AS (SELECT * FROM feeds UNION ALL SELECT * FROM nofeed),
lb AS (SELECT * FROM barge_loading_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY barge_id ORDER BY timestamp DESC, jetty_id DESC NULLS LAST, loading_rate_tph DESC NULLS LAST, loaded_tonnage DESC NULLS LAST, target_tonnage DESC NULLS LAST, status DESC NULLS LAST, eta_completion DESC NULLS LAST) = 1),
rate AS (SELECT jetty_id, sum(loading_rate_tph::DECIMAL(28,8)) AS r FROM lb WHERE status = 'loading' GROUP BY jetty_id),
draw AS (SELECT pj.stockpile_id, sum(rate.r)::DOUBLE AS d FROM pj JOIN rate ON pj.jetty_id = rate.jetty_id GROUP BY 1)
SELECT s.stockpile_id, l.estimated_tonnage AS stock_ton, draw.d AS draw_rate_tph,
  CASE WHEN draw.d IS NULL OR draw.d = 0 THEN NULL ELSE l.estimated_tonnage / draw.d END AS runway_hours
FROM dim_stockpile s LEFT JOIN (SELECT * FROM stockpile_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY stockpile_id ORDER BY timestamp DESC, level_percentage DESC NULLS LAST, estimated_tonnage DESC NULLS LAST, max_capacity_ton DESC NULLS LAST, coal_quality DESC NULLS LAST, temperature_celsius DESC NULLS LAST) = 1) l ON s.stockpile_id = l.stockpile_id LEFT JOIN draw ON s.stockpile_id = draw.stockpile_id
