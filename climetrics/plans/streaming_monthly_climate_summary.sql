SELECT location_id, yr AS year, mo AS month, count(*)::BIGINT AS row_count,
       sum(precipitation_hours) AS total_precipitation_hours, avg(temperature_2m_mean) AS mean_temperature
FROM typed
WHERE temperature_2m_mean IS NOT NULL AND precipitation_hours IS NOT NULL
GROUP BY location_id, yr, mo
