WITH t AS (SELECT sum(payload_ton::DECIMAL(28,8)) AS tons, count(*) AS trips, count(DISTINCT (truck_id, CAST(make_timestamp(epoch_us(timestamp) - 21600000000) AS DATE), CASE WHEN (epoch_us(timestamp) % 86400000000) // 3600000000 >= 6 AND (epoch_us(timestamp) % 86400000000) // 3600000000 < 18 THEN 1 ELSE 2 END)) AS units
  FROM hauling_events WHERE status = 'unloaded'),
r AS (SELECT CAST(5 AS INTEGER) AS n, CASE WHEN trips = 0 THEN 0.0 ELSE tons::DOUBLE / trips END AS avg_payload_per_trip,
        CASE WHEN units = 0 THEN NULL ELSE trips / units END AS trips_per_truck_shift FROM t)
SELECT *, n * avg_payload_per_trip * trips_per_truck_shift AS tons_lost_per_shift FROM r
