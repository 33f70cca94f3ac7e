-- Every key of the three event tables with the JSON type that it needs.
WITH keys(stream, key, kind) AS (VALUES
  ('hauling', 'truck_id', 'id'), ('hauling', 'timestamp', 'time'), ('hauling', 'latitude', 'number'),
  ('hauling', 'longitude', 'number'), ('hauling', 'speed_kmh', 'number'), ('hauling', 'payload_ton', 'number'),
  ('hauling', 'status', 'text'), ('hauling', 'route', 'text'), ('hauling', 'cycle_phase', 'text'),
  ('stockpile', 'stockpile_id', 'id'), ('stockpile', 'timestamp', 'time'), ('stockpile', 'level_percentage', 'number'),
  ('stockpile', 'estimated_tonnage', 'number'), ('stockpile', 'max_capacity_ton', 'number'),
  ('stockpile', 'coal_quality', 'text'), ('stockpile', 'temperature_celsius', 'number'),
  ('barge', 'barge_id', 'id'), ('barge', 'timestamp', 'time'), ('barge', 'jetty_id', 'text'),
  ('barge', 'loading_rate_tph', 'number'), ('barge', 'loaded_tonnage', 'number'), ('barge', 'target_tonnage', 'number'),
  ('barge', 'status', 'text'), ('barge', 'eta_completion', 'optional time')),
bodies AS (
  SELECT message_id, stream, body FROM telemetry_messages WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
fields AS (
  SELECT b.message_id, k.stream, k.key, k.kind, json_type(b.body, '$."' || k.key || '"') AS type,
    json_extract_string(b.body, '$."' || k.key || '"') AS value
  FROM bodies b JOIN keys k ON k.stream = b.stream),
judged AS (
  SELECT *, type IS NULL OR type = 'NULL' AS missing,
    coalesce(type = 'VARCHAR' AND regexp_full_match(value, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)')
      AND try_cast(value AS TIMESTAMPTZ) IS NOT NULL, false) AS is_time
  FROM fields),
good AS (
  SELECT message_id, stream, max(value) FILTER (key = 'truck_id') AS truck_id, max(value) FILTER (key = 'cycle_phase') AS cycle_phase,
    max(try_cast(value AS TIMESTAMPTZ)) FILTER (key = 'timestamp' AND is_time) AS timestamp
  FROM judged GROUP BY message_id, stream
  HAVING bool_and(CASE kind WHEN 'id' THEN NOT missing AND type = 'VARCHAR' WHEN 'time' THEN is_time WHEN 'text' THEN missing OR type = 'VARCHAR'
    WHEN 'number' THEN missing OR type IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') ELSE missing OR is_time END)),
rows AS (
  SELECT 'hauling' AS stream, truck_id, timestamp, cycle_phase, false AS added FROM hauling_events
  UNION ALL SELECT 'stockpile', NULL, timestamp, NULL, false FROM stockpile_events
  UNION ALL SELECT 'barge', NULL, timestamp, NULL, false FROM barge_loading_events
  UNION ALL SELECT stream, truck_id, timestamp, cycle_phase, true FROM good),
trips AS (SELECT DISTINCT truck_id, timestamp FROM rows WHERE stream = 'hauling' AND cycle_phase = 'unloaded'),
-- Minutes to one decimal, halves up, in whole tenths: six seconds are a tenth of a minute.
cycles AS (
  SELECT truck_id, timestamp,
    (epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER (PARTITION BY truck_id ORDER BY timestamp) + 3000000) // 6000000 AS tenths
  FROM trips)
SELECT CASE r.stream WHEN 'hauling' THEN 'fact_hauling' WHEN 'stockpile' THEN 'fact_stockpile' ELSE 'fact_barge_loading' END AS fact_table,
  CAST(strftime(r.timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_key,
  count(*) FILTER (NOT added) AS landed_rows, count(*) FILTER (added) AS added_rows, sum(c.tenths) / 10.0 AS cycle_minutes
FROM rows r LEFT JOIN cycles c
  ON r.stream = 'hauling' AND r.cycle_phase = 'unloaded' AND c.truck_id = r.truck_id AND c.timestamp = r.timestamp
GROUP BY ALL
