WITH t AS (SELECT truck_id, sum(payload_ton::DECIMAL(28,8))::DOUBLE AS total_tonnage FROM hauling_events WHERE status = 'unloaded' GROUP BY truck_id)
SELECT CAST(row_number() OVER (ORDER BY total_tonnage DESC NULLS LAST, t.truck_id) AS INTEGER) AS rank_no, t.truck_id, d.truck_name, d.truck_type, total_tonnage
FROM t LEFT JOIN dim_truck d ON t.truck_id = d.truck_id QUALIFY rank_no <= 10
