SELECT status, count(*) AS readings FROM barge_loading_events GROUP BY status
