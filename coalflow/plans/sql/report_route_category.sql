WITH c AS (SELECT r.route_category, coalesce(sum(h.payload_ton::DECIMAL(28,8)), 0) AS t FROM hauling_events h
  LEFT JOIN dim_route r ON h.route = r.route_name WHERE h.status = 'unloaded' GROUP BY r.route_category)
SELECT route_category, t::DOUBLE AS total_tonnage, CASE WHEN (SELECT sum(t) FROM c) = 0 THEN NULL ELSE t::DOUBLE / (SELECT sum(t) FROM c)::DOUBLE END AS share FROM c
