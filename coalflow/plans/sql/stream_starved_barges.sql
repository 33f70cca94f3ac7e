-- Every stretch in which a low level and a wait in the same place overlap; stretches that touch are one spell.
WITH stock AS (
  SELECT stockpile_id, timestamp AS t, level_percentage AS level, lead(timestamp) OVER (PARTITION BY stockpile_id ORDER BY timestamp) AS until
  FROM (SELECT * FROM stockpile_events QUALIFY row_number() OVER (PARTITION BY stockpile_id, timestamp ORDER BY level_percentage DESC NULLS LAST,
    estimated_tonnage DESC NULLS LAST, max_capacity_ton DESC NULLS LAST, coal_quality DESC NULLS LAST, temperature_celsius DESC NULLS LAST) = 1)),
barge AS (
  SELECT barge_id, timestamp AS t, jetty_id, status, lead(timestamp) OVER (PARTITION BY barge_id ORDER BY timestamp) AS until
  FROM (SELECT * FROM barge_loading_events QUALIFY row_number() OVER (PARTITION BY barge_id, timestamp ORDER BY jetty_id DESC NULLS LAST,
    loading_rate_tph DESC NULLS LAST, loaded_tonnage DESC NULLS LAST, target_tonnage DESC NULLS LAST, status DESC NULLS LAST, eta_completion DESC NULLS LAST) = 1)),
stretches AS (
  SELECT s.stockpile_id, b.barge_id, greatest(s.t, b.t) AS t,
    least(coalesce(s.until, TIMESTAMPTZ '9999-12-31 00:00:00+00'), coalesce(b.until, TIMESTAMPTZ '9999-12-31 00:00:00+00')) AS until, s.level
  FROM stock s JOIN dim_stockpile ds USING (stockpile_id) JOIN dim_jetty j ON j.location = ds.location JOIN barge b ON b.jetty_id = j.jetty_id
  WHERE s.level < 30 AND b.status = 'waiting' AND (b.until IS NULL OR s.t < b.until) AND (s.until IS NULL OR b.t < s.until)),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY stockpile_id, barge_id ORDER BY t) AS spell
  FROM (SELECT *, CASE WHEN lag(until) OVER (PARTITION BY stockpile_id, barge_id ORDER BY t) = t THEN 0 ELSE 1 END AS begins FROM stretches))
SELECT stockpile_id, barge_id, min(t) AS start_time, nullif(max(until), TIMESTAMPTZ '9999-12-31 00:00:00+00') AS end_time, min(level) AS lowest_level
FROM numbered GROUP BY stockpile_id, barge_id, spell
