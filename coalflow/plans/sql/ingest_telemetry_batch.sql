WITH m0 AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM telemetry_messages),
m AS (SELECT message_id, stream, jb, coalesce(jb IS NOT NULL AND json_type(jb) = 'OBJECT' AND ((stream = 'hauling' AND (json_type(jb, '$."truck_id"') IS NOT NULL AND json_type(jb, '$."truck_id"') <> 'NULL') AND (json_type(jb, '$."timestamp"') IS NOT NULL AND json_type(jb, '$."timestamp"') <> 'NULL') AND (json_type(jb, '$."truck_id"') IS NULL OR json_type(jb, '$."truck_id"') IN ('NULL', 'VARCHAR')) AND (json_type(jb, '$."timestamp"') IS NULL OR json_type(jb, '$."timestamp"') = 'NULL' OR (json_type(jb, '$."timestamp"') = 'VARCHAR' AND regexp_full_match(json_extract_string(jb, '$."timestamp"'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)') AND TRY_CAST(json_extract_string(jb, '$."timestamp"') AS TIMESTAMPTZ) IS NOT NULL)) AND (json_type(jb, '$."latitude"') IS NULL OR json_type(jb, '$."latitude"') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')) AND (json_type(jb, '$."longitude"') IS NULL OR json_type(jb, '$."longitude"') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')) AND (json_type(jb, '$."speed_kmh"') IS NULL OR json_type(jb, '$."speed_kmh"') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')) AND (json_type(jb, '$."payload_ton"') IS NULL OR json_type(jb, '$."payload_ton"') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')) AND (json_type(jb, '$."status"') IS NULL OR json_type(jb, '$."status"') IN ('NULL', 'VARCHAR')) AND (json_type(jb, '$."route"') IS NULL OR json_type(jb, '$."route"') IN ('NULL', 'VARCHAR')) AND (json_type(jb, '$."cycle_phase"') IS NULL OR json_type(jb, '$."cycle_phase"') IN ('NULL', 'VARCHAR'))) OR (stream = 'stockpile' AND (json_type(jb, '$."stockpile_id"') IS NOT NULL AND json_type(jb, '$."stockpile_id"') <> 'NULL') AND (json_type(jb, '$."timestamp"') IS NOT NULL AND json_type(jb, '$."timestamp"') <> 'NULL') AND (json_type(jb, '$."stockpile_id"') IS NULL OR json_type(jb, '$."stockpile_id"') IN ('NULL', 'VARCHAR')) AND (json_type(jb, '$."timestamp"') IS NULL OR json_type(jb, '$."timestamp"') = 'NULL' OR (json_type(jb, '$."timestamp"') = 'VARCHAR' AND regexp_full_match(json_extract_string(jb, '$."timestamp"'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)') AND TRY_CAST(json_extract_string(jb, '$."timestamp"') AS TIMESTAMPTZ) IS NOT NULL)) AND (json_type(jb, '$."level_percentage"') IS NULL OR json_type(jb, '$."level_percentage"') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')) AND (json_type(jb, '$."estimated_tonnage"') IS NULL OR json_type(jb, '$."estimated_tonnage"') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')) AND (json_type(jb, '$."max_capacity_ton"') IS NULL OR json_type(jb, '$."max_capacity_ton"') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')) AND (json_type(jb, '$."coal_quality"') IS NULL OR json_type(jb, '$."coal_quality"') IN ('NULL', 'VARCHAR')) AND (json_type(jb, '$."temperature_celsius"') IS NULL OR json_type(jb, '$."temperature_celsius"') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))) OR (stream = 'barge' AND (json_type(jb, '$."barge_id"') IS NOT NULL AND json_type(jb, '$."barge_id"') <> 'NULL') AND (json_type(jb, '$."timestamp"') IS NOT NULL AND json_type(jb, '$."timestamp"') <> 'NULL') AND (json_type(jb, '$."barge_id"') IS NULL OR json_type(jb, '$."barge_id"') IN ('NULL', 'VARCHAR')) AND (json_type(jb, '$."timestamp"') IS NULL OR json_type(jb, '$."timestamp"') = 'NULL' OR (json_type(jb, '$."timestamp"') = 'VARCHAR' AND regexp_full_match(json_extract_string(jb, '$."timestamp"'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)') AND TRY_CAST(json_extract_string(jb, '$."timestamp"') AS TIMESTAMPTZ) IS NOT NULL)) AND (json_type(jb, '$."jetty_id"') IS NULL OR json_type(jb, '$."jetty_id"') IN ('NULL', 'VARCHAR')) AND (json_type(jb, '$."loading_rate_tph"') IS NULL OR json_type(jb, '$."loading_rate_tph"') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')) AND (json_type(jb, '$."loaded_tonnage"') IS NULL OR json_type(jb, '$."loaded_tonnage"') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')) AND (json_type(jb, '$."target_tonnage"') IS NULL OR json_type(jb, '$."target_tonnage"') IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')) AND (json_type(jb, '$."status"') IS NULL OR json_type(jb, '$."status"') IN ('NULL', 'VARCHAR')) AND (json_type(jb, '$."eta_completion"') IS NULL OR json_type(jb, '$."eta_completion"') = 'NULL' OR (json_type(jb, '$."eta_completion"') = 'VARCHAR' AND regexp_full_match(json_extract_string(jb, '$."eta_completion"'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)') AND TRY_CAST(json_extract_string(jb, '$."eta_completion"') AS TIMESTAMPTZ) IS NOT NULL)))), false) AS is_valid FROM m0)
SELECT message_id, stream, is_valid,
  CASE WHEN is_valid THEN json_extract_string(jb, '$."' || CASE stream WHEN 'hauling' THEN 'truck_id' WHEN 'stockpile' THEN 'stockpile_id' ELSE 'barge_id' END || '"') END AS entity_id,
  CASE WHEN is_valid THEN TRY_CAST(json_extract_string(jb, '$."timestamp"') AS TIMESTAMPTZ) END AS event_time
FROM m
