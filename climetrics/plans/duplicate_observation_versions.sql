WITH dr AS (
    SELECT location_id, record_date, weather_code, temperature_2m_max, temperature_2m_min, temperature_2m_mean, apparent_temperature_max, apparent_temperature_min, apparent_temperature_mean, daylight_duration, sunshine_duration, precipitation_sum, rain_sum, precipitation_hours, wind_speed_10m_max, wind_gusts_10m_max, wind_direction_10m_dominant, shortwave_radiation_sum, et0_fao_evapotranspiration, sunrise, sunset, ingested_at, count(*) AS copies,
           CASE WHEN regexp_full_match(trim(record_date), '\d{1,2}/\d{1,2}/\d{4}')
                THEN try_strptime(trim(record_date), '%d/%m/%Y')::DATE END AS d
    FROM daily_weather
    GROUP BY ALL
)
SELECT location_id, d AS record_date, sum(copies)::BIGINT AS row_count, count(*)::BIGINT AS distinct_versions,
       min(ingested_at) AS first_arrival, max(ingested_at) AS last_arrival,
       count(DISTINCT (weather_code, temperature_2m_max, temperature_2m_min, temperature_2m_mean, apparent_temperature_max, apparent_temperature_min, apparent_temperature_mean, daylight_duration, sunshine_duration, precipitation_sum, rain_sum, precipitation_hours, wind_speed_10m_max, wind_gusts_10m_max, wind_direction_10m_dominant, shortwave_radiation_sum, et0_fao_evapotranspiration)) > 1 AS changed
FROM dr WHERE d IS NOT NULL
GROUP BY location_id, d
HAVING sum(copies) >= 2
