SELECT truck_id, route, count(*) AS readings FROM hauling_events WHERE contains(route, 'Port') GROUP BY 1, 2
