WITH t AS (SELECT coalesce(sum(payload_ton::DECIMAL(28,8))::DOUBLE, 0.0) AS tons_today, count(DISTINCT truck_id) AS hauling_trucks
  FROM hauling_events WHERE timestamp >= TIMESTAMPTZ '2025-06-14 00:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' AND status = 'unloaded'),
u AS (SELECT *, CASE WHEN hauling_trucks = 0 THEN NULL ELSE tons_today / hauling_trucks END AS tons_per_truck, greatest(0.0, 15000.0 - tons_today) AS shortfall FROM t)
SELECT *, CASE WHEN tons_per_truck IS NULL OR tons_per_truck = 0 THEN NULL ELSE CAST(ceil(shortfall / tons_per_truck) AS BIGINT) END AS trucks_needed FROM u
