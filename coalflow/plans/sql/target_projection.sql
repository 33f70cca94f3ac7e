WITH t AS (SELECT coalesce(sum(payload_ton::DECIMAL(28,8))::DOUBLE, 0.0) AS tons_today FROM hauling_events WHERE timestamp >= TIMESTAMPTZ '2025-06-14 00:00:00+00' AND timestamp <= TIMESTAMPTZ '2025-06-14 18:00:00+00' AND status = 'unloaded')
SELECT tons_today, tons_today / 15000.0 AS share_of_target, 18.0 AS hours_elapsed, 6.0 AS hours_left,
  tons_today + tons_today / 18.0 * 6.0 AS projected_tons, tons_today + tons_today / 18.0 * 6.0 >= 15000.0 AS on_track FROM t
