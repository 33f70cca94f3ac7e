WITH d AS (SELECT truck_id, timestamp, cycle_phase, status,
  CASE cycle_phase WHEN 'hauling' THEN 'loaded' WHEN 'queuing' THEN 'loaded' WHEN 'returning' THEN 'empty' ELSE cycle_phase END AS derived_status
  FROM hauling_events WHERE cycle_phase IN ('loading', 'hauling', 'queuing', 'unloading', 'unloaded', 'returning', 'idle'))
SELECT *, coalesce(status = derived_status, false) AS matches FROM d
