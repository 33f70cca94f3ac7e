SELECT CAST(row_number() OVER (ORDER BY tons DESC NULLS LAST, truck_id) AS INTEGER) AS rank_no, truck_id, tons
FROM (SELECT truck_id, round(sum(payload_ton::DECIMAL(28,8)), 0)::DOUBLE AS tons FROM hauling_events
      WHERE timestamp > TIMESTAMPTZ '2025-06-13 18:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' AND status = 'unloaded' GROUP BY truck_id) t
QUALIFY rank_no <= 10
