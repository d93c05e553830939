SELECT location_id, district, yr AS year, mo AS month,
       sum(precipitation_hours) AS total_precipitation_hours,
       avg(temperature_2m_mean) AS mean_temperature
FROM dtyped
WHERE yr BETWEEN 2010 AND 2019
  AND temperature_2m_mean IS NOT NULL AND precipitation_hours IS NOT NULL
GROUP BY location_id, district, yr, mo
