SELECT district, yr AS year, mo AS month,
       count(DISTINCT (location_id, d))::BIGINT AS site_days,
       sum(precipitation_hours) AS total_precipitation_hours,
       sum(precipitation_sum) AS total_precipitation_mm,
       avg(temperature_2m_mean) AS mean_temperature,
       CASE WHEN count(temperature_2m_mean) > 0
            THEN sum(round(temperature_2m_mean * 100)::HUGEINT) > 3000 * count(temperature_2m_mean) END AS hot,
       CASE WHEN count(shortwave_radiation_sum) > 0
            THEN 100.0 * count_if(shortwave_radiation_sum > 15) / count(shortwave_radiation_sum) END AS pct_high_radiation
FROM dtyped GROUP BY district, yr, mo
