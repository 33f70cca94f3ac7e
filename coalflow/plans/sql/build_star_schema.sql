SELECT table_name, CAST(row_count_i AS BIGINT) AS row_count, CAST(NULL AS VARCHAR) AS error FROM (SELECT * FROM (VALUES ('dim_truck', (SELECT count(*) FROM dim_truck)), ('dim_route', (SELECT count(*) FROM dim_route)),
  ('dim_stockpile', (SELECT count(*) FROM dim_stockpile)), ('dim_barge', (SELECT count(*) FROM dim_barge)), ('dim_jetty', (SELECT count(*) FROM dim_jetty)),
  ('dim_date', 730), ('fact_hauling', (SELECT count(*) FROM hauling_events)), ('fact_stockpile', (SELECT count(*) FROM stockpile_events)),
  ('fact_barge_loading', (SELECT count(*) FROM barge_loading_events))) v(table_name, row_count_i))
