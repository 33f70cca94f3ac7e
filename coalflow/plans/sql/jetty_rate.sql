SELECT jetty_id, (CASE WHEN (count(loading_rate_tph)) IS NULL OR (count(loading_rate_tph)) = 0 OR (sum(loading_rate_tph::DECIMAL(28,8))) IS NULL THEN NULL WHEN ((sum(loading_rate_tph::DECIMAL(28,8)))::DECIMAL(38,8) * 100000000)::HUGEINT * 1 >= 0 THEN ((((sum(loading_rate_tph::DECIMAL(28,8)))::DECIMAL(38,8) * 100000000)::HUGEINT * 1 * 2 + abs(((count(loading_rate_tph))::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((count(loading_rate_tph))::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((count(loading_rate_tph))::DECIMAL(38,8) * 100000000)::HUGEINT) / 1.0 ELSE -((-((sum(loading_rate_tph::DECIMAL(28,8)))::DECIMAL(38,8) * 100000000)::HUGEINT * 1 * 2 + abs(((count(loading_rate_tph))::DECIMAL(38,8) * 100000000)::HUGEINT)) // (abs(((count(loading_rate_tph))::DECIMAL(38,8) * 100000000)::HUGEINT) * 2)) * sign(((count(loading_rate_tph))::DECIMAL(38,8) * 100000000)::HUGEINT) / 1.0 END) AS avg_rate FROM barge_loading_events
WHERE status = 'loading' GROUP BY jetty_id
