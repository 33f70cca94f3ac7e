WITH t AS (SELECT h.truck_id, d.truck_type, sum(h.payload_ton::DECIMAL(28,8)) AS tons FROM hauling_events h
  LEFT JOIN dim_truck d ON h.truck_id = d.truck_id WHERE h.status = 'unloaded' GROUP BY 1, 2)
SELECT truck_type, count(*) AS trucks, coalesce(sum(tons)::DOUBLE, 0.0) AS total_tonnage, coalesce(sum(tons)::DOUBLE, 0.0) / count(*) AS tons_per_truck
FROM t GROUP BY truck_type
