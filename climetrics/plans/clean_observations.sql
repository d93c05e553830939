WITH obs AS (
    -- The feed with NaN as NULL and the day-first date parsed (NULL when unusable).
    SELECT
        location_id,
        record_date AS raw_date,
        CASE WHEN regexp_full_match(trim(record_date), '\d{1,2}/\d{1,2}/\d{4}')
             THEN try_strptime(trim(record_date), '%d/%m/%Y')::DATE END AS d,
        weather_code,
        CASE WHEN isnan(temperature_2m_max) THEN NULL ELSE temperature_2m_max END AS temperature_2m_max,
        CASE WHEN isnan(temperature_2m_min) THEN NULL ELSE temperature_2m_min END AS temperature_2m_min,
        CASE WHEN isnan(temperature_2m_mean) THEN NULL ELSE temperature_2m_mean END AS temperature_2m_mean,
        CASE WHEN isnan(apparent_temperature_max) THEN NULL ELSE apparent_temperature_max END AS apparent_temperature_max,
        CASE WHEN isnan(apparent_temperature_min) THEN NULL ELSE apparent_temperature_min END AS apparent_temperature_min,
        CASE WHEN isnan(apparent_temperature_mean) THEN NULL ELSE apparent_temperature_mean END AS apparent_temperature_mean,
        CASE WHEN isnan(daylight_duration) THEN NULL ELSE daylight_duration END AS daylight_duration,
        CASE WHEN isnan(sunshine_duration) THEN NULL ELSE sunshine_duration END AS sunshine_duration,
        CASE WHEN isnan(precipitation_sum) THEN NULL ELSE precipitation_sum END AS precipitation_sum,
        CASE WHEN isnan(rain_sum) THEN NULL ELSE rain_sum END AS rain_sum,
        CASE WHEN isnan(precipitation_hours) THEN NULL ELSE precipitation_hours END AS precipitation_hours,
        CASE WHEN isnan(wind_speed_10m_max) THEN NULL ELSE wind_speed_10m_max END AS wind_speed_10m_max,
        CASE WHEN isnan(wind_gusts_10m_max) THEN NULL ELSE wind_gusts_10m_max END AS wind_gusts_10m_max,
        CASE WHEN isnan(wind_direction_10m_dominant) THEN NULL ELSE wind_direction_10m_dominant END AS wind_direction_10m_dominant,
        CASE WHEN isnan(shortwave_radiation_sum) THEN NULL ELSE shortwave_radiation_sum END AS shortwave_radiation_sum,
        CASE WHEN isnan(et0_fao_evapotranspiration) THEN NULL ELSE et0_fao_evapotranspiration END AS et0_fao_evapotranspiration,
        ingested_at
    FROM daily_weather
),
typed AS (
    SELECT *, year(d)::INTEGER AS yr, month(d)::INTEGER AS mo FROM obs WHERE d IS NOT NULL
)
SELECT location_id, d AS record_date, yr AS year, mo AS month, weather_code,
       temperature_2m_max,
       temperature_2m_min,
       temperature_2m_mean,
       apparent_temperature_max,
       apparent_temperature_min,
       apparent_temperature_mean,
       daylight_duration,
       sunshine_duration,
       precipitation_sum,
       rain_sum,
       precipitation_hours,
       wind_speed_10m_max,
       wind_gusts_10m_max,
       wind_direction_10m_dominant,
       shortwave_radiation_sum,
       et0_fao_evapotranspiration,
       ingested_at
FROM typed
