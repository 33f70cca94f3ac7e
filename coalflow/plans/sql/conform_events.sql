WITH documented AS (
  SELECT 'truck_id' AS kind, truck_id AS text FROM dim_truck
  UNION SELECT 'route', route_name FROM dim_route
  UNION SELECT 'stockpile_id', stockpile_id FROM dim_stockpile
  UNION SELECT 'barge_id', barge_id FROM dim_barge
  UNION SELECT 'jetty_id', jetty_id FROM dim_jetty
  UNION SELECT 'truck status', unnest(['loading', 'loaded', 'unloading', 'unloaded', 'empty', 'idle'])
  UNION SELECT 'cycle_phase', unnest(['loading', 'hauling', 'queuing', 'unloading', 'unloaded', 'returning', 'idle'])
  UNION SELECT 'barge status', unnest(['waiting', 'loading', 'loaded', 'departed'])),
found AS (
  SELECT 'truck_id' AS kind, truck_id AS text FROM hauling_events UNION SELECT 'route', route FROM hauling_events
  UNION SELECT 'truck status', status FROM hauling_events UNION SELECT 'cycle_phase', cycle_phase FROM hauling_events
  UNION SELECT 'stockpile_id', stockpile_id FROM stockpile_events UNION SELECT 'barge_id', barge_id FROM barge_loading_events
  UNION SELECT 'jetty_id', jetty_id FROM barge_loading_events UNION SELECT 'barge status', status FROM barge_loading_events),
-- \s has the ASCII white space, \p{Z} the separators such as no-break spaces.
spelled AS (SELECT kind, text, replace(regexp_replace(lower(text), '[\s\v\x{85}\p{Z}]', '', 'g'), '–', '-') AS key FROM found),
meaning AS (
  SELECT s.kind, s.text, coalesce(max(d.text) FILTER (d.text = s.text), min(d.text)) AS value
  FROM spelled s JOIN documented d
    ON d.kind = s.kind AND replace(regexp_replace(lower(d.text), '[\s\v\x{85}\p{Z}]', '', 'g'), '–', '-') = s.key
  GROUP BY s.kind, s.text),
hauling AS (
  SELECT DISTINCT e.* REPLACE (a.value AS truck_id, b.value AS route, c.value AS status, d.value AS cycle_phase)
  FROM hauling_events e JOIN meaning a ON a.kind = 'truck_id' AND a.text = e.truck_id
  LEFT JOIN meaning b ON b.kind = 'route' AND b.text = e.route
  LEFT JOIN meaning c ON c.kind = 'truck status' AND c.text = e.status
  LEFT JOIN meaning d ON d.kind = 'cycle_phase' AND d.text = e.cycle_phase),
stockpile AS (
  SELECT DISTINCT e.* REPLACE (a.value AS stockpile_id)
  FROM stockpile_events e JOIN meaning a ON a.kind = 'stockpile_id' AND a.text = e.stockpile_id),
barge AS (
  SELECT DISTINCT e.* REPLACE (a.value AS barge_id, b.value AS jetty_id, c.value AS status)
  FROM barge_loading_events e JOIN meaning a ON a.kind = 'barge_id' AND a.text = e.barge_id
  LEFT JOIN meaning b ON b.kind = 'jetty_id' AND b.text = e.jetty_id
  LEFT JOIN meaning c ON c.kind = 'barge status' AND c.text = e.status)
SELECT 'hauling_events' AS table_name, 'truck_id' AS column_name, truck_id AS value, count(*) AS row_count FROM hauling GROUP BY truck_id
UNION ALL SELECT 'hauling_events', 'route', route, count(*) FROM hauling GROUP BY route
UNION ALL SELECT 'hauling_events', 'status', status, count(*) FROM hauling GROUP BY status
UNION ALL SELECT 'hauling_events', 'cycle_phase', cycle_phase, count(*) FROM hauling GROUP BY cycle_phase
UNION ALL SELECT 'stockpile_events', 'stockpile_id', stockpile_id, count(*) FROM stockpile GROUP BY stockpile_id
UNION ALL SELECT 'barge_loading_events', 'barge_id', barge_id, count(*) FROM barge GROUP BY barge_id
UNION ALL SELECT 'barge_loading_events', 'jetty_id', jetty_id, count(*) FROM barge GROUP BY jetty_id
UNION ALL SELECT 'barge_loading_events', 'status', status, count(*) FROM barge GROUP BY status
