WITH fs AS (SELECT *, CAST(strftime(timestamp AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_key FROM stockpile_events),
lt AS (SELECT stockpile_id, level_percentage FROM fs QUALIFY row_number() OVER (PARTITION BY stockpile_id ORDER BY timestamp DESC, level_percentage DESC NULLS LAST, estimated_tonnage DESC NULLS LAST, max_capacity_ton DESC NULLS LAST, coal_quality DESC NULLS LAST, temperature_celsius DESC NULLS LAST) = 1),
pp AS (SELECT stockpile_id, sum(estimated_tonnage::DECIMAL(28,8)) AS tons, sum(temperature_celsius::DECIMAL(28,8)) AS ts, count(temperature_celsius) AS tn,
        sum(level_percentage::DECIMAL(28,8)) AS ls, count(level_percentage) AS ln, max(level_percentage) AS mx FROM fs GROUP BY stockpile_id),
cap AS (SELECT sum(max_capacity_ton::DECIMAL(28,8)) AS c FROM dim_stockpile),
cur AS (SELECT avg(level_percentage::DECIMAL(28,8)) AS cl FROM lt ),
sm AS (SELECT CASE WHEN (SELECT c FROM cap) IS NULL OR (SELECT c FROM cap) = 0 THEN NULL ELSE sum(tons)::DOUBLE / (SELECT c FROM cap)::DOUBLE END AS stockpile_utilization,
        CASE WHEN sum(tn) > 0 THEN sum(ts)::DOUBLE / sum(tn) END AS avg_temperature,
        CASE WHEN count(*) FILTER (WHERE mx < 30) > 0 THEN count(*) FILTER (WHERE mx < 30) END AS critical_stockpiles,
        CASE WHEN sum(ln) > 0 THEN sum(ls)::DOUBLE / sum(ln) END AS avg_level
      FROM pp )
SELECT (SELECT cl::DOUBLE FROM cur) AS current_level, avg_level, critical_stockpiles, avg_temperature FROM sm
