SELECT district, yr AS year, count(*)::BIGINT AS row_count,
       sum(precipitation_sum) AS total_precipitation_mm,
       sum(precipitation_hours) AS total_precipitation_hours,
       avg(temperature_2m_mean) AS mean_temperature,
       max(temperature_2m_max) AS max_temperature,
       min(temperature_2m_min) AS min_temperature
FROM dtyped GROUP BY district, yr
