, summary AS (
    SELECT district, yr, mo, sum(precipitation_hours) AS total, avg(temperature_2m_mean) AS mean
    FROM dtyped
    WHERE yr BETWEEN 2010 AND 2019 AND temperature_2m_mean IS NOT NULL AND precipitation_hours IS NOT NULL
    GROUP BY location_id, district, yr, mo
)
SELECT district || ',' || yr::VARCHAR || ',' || lpad(mo::VARCHAR, 2, '0') || chr(9)
       || 'Total Precipitation=' || total::VARCHAR || ', Mean Temperature=' || mean::VARCHAR AS line
FROM summary
