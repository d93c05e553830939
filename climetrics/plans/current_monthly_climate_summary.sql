, cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY location_id, d
            ORDER BY ingested_at DESC, temperature_2m_mean DESC NULLS LAST, precipitation_hours DESC NULLS LAST
        ) AS rn
        FROM typed
    ) WHERE rn = 1
)
SELECT location_id, district, yr AS year, mo AS month,
       count(*) AS site_days,
       sum(precipitation_hours) AS total_precipitation_hours,
       avg(temperature_2m_mean) AS mean_temperature
FROM cur JOIN lookup USING (location_id)
WHERE yr BETWEEN 2010 AND 2019
  AND temperature_2m_mean IS NOT NULL AND precipitation_hours IS NOT NULL
GROUP BY location_id, district, yr, mo
