WITH t AS (SELECT sum(payload_ton::DECIMAL(28,8)) AS tons, count(*) AS trips, count(DISTINCT (truck_id, CAST(timestamp AT TIME ZONE 'UTC' AS DATE))) AS units
  FROM hauling_events WHERE status = 'unloaded'),
f AS (SELECT count(*) AS fleet_size FROM dim_truck),
r AS (SELECT fleet_size, CASE WHEN trips = 0 THEN 0.0 ELSE tons::DOUBLE / trips END AS avg_payload_per_trip,
        CASE WHEN units = 0 THEN NULL ELSE trips / units END AS trips_per_truck_day FROM t, f),
c AS (SELECT *, fleet_size * avg_payload_per_trip * trips_per_truck_day AS daily_capacity FROM r)
SELECT *, CASE WHEN daily_capacity IS NULL OR daily_capacity = 0 THEN NULL ELSE 20000.0 / daily_capacity END AS days_needed FROM c
