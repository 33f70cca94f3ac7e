SELECT stockpile_id, to_timestamp(floor(epoch_us(timestamp) / 3600000000) * 3600) AS hour, avg(level_percentage::DECIMAL(28,8))::DOUBLE AS avg_level,
  avg(temperature_celsius::DECIMAL(28,8))::DOUBLE AS avg_temperature,
  avg(level_percentage::DECIMAL(28,8)) < 30 AS below_30, avg(level_percentage::DECIMAL(28,8)) > 90 AS above_90,
  avg(temperature_celsius::DECIMAL(28,8)) > 60 AS above_60c
FROM stockpile_events GROUP BY 1, 2
