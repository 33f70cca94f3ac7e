SELECT timestamp, event_type, item_id FROM (
  SELECT timestamp, 'Hauling' AS event_type, truck_id AS item_id FROM hauling_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  UNION ALL SELECT timestamp, 'Stockpile', stockpile_id FROM stockpile_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00'
  UNION ALL SELECT timestamp, 'Barge', barge_id FROM barge_loading_events WHERE timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00') t
ORDER BY timestamp DESC, event_type, item_id LIMIT 20
