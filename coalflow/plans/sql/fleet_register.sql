SELECT truck_id, truck_name, truck_type, max_payload_ton, operator_name,
  CASE WHEN regexp_full_match(commissioning_date, '\d{4}-\d{2}-\d{2}') THEN CAST(TRY_STRPTIME(commissioning_date, '%Y-%m-%d') AS DATE)
       WHEN regexp_full_match(commissioning_date, '\d{2}/\d{2}/\d{4}') THEN CAST(TRY_STRPTIME(commissioning_date, '%d/%m/%Y') AS DATE)
  END AS commissioned_on
FROM dim_truck
