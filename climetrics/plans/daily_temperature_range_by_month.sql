SELECT district, yr AS year, mo AS month,
       avg(temperature_2m_max - temperature_2m_min) AS mean_range,
       max(temperature_2m_max - temperature_2m_min) AS max_range,
       count(*)::BIGINT AS row_count
FROM dtyped
WHERE temperature_2m_max IS NOT NULL AND temperature_2m_min IS NOT NULL
GROUP BY district, yr, mo
