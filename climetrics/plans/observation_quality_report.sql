WITH dr AS (
    SELECT location_id, record_date, weather_code, temperature_2m_max, temperature_2m_min, temperature_2m_mean, apparent_temperature_max, apparent_temperature_min, apparent_temperature_mean, daylight_duration, sunshine_duration, precipitation_sum, rain_sum, precipitation_hours, wind_speed_10m_max, wind_gusts_10m_max, wind_direction_10m_dominant, shortwave_radiation_sum, et0_fao_evapotranspiration, sunrise, sunset, ingested_at, count(*) AS copies,
           CASE WHEN regexp_full_match(trim(record_date), '\d{1,2}/\d{1,2}/\d{4}')
                THEN try_strptime(trim(record_date), '%d/%m/%Y')::DATE END AS d
    FROM daily_weather
    GROUP BY ALL
)
, per_site AS (
    SELECT location_id, sum(copies)::BIGINT AS row_count,
           sum(CASE WHEN d IS NULL THEN copies ELSE 0 END)::BIGINT AS bad_dates,
           sum(CASE WHEN temperature_2m_mean IS NULL OR isnan(temperature_2m_mean) THEN copies ELSE 0 END)::BIGINT AS missing_mean_temp,
           sum(((CASE WHEN isnan(temperature_2m_max) THEN 1 ELSE 0 END) + (CASE WHEN isnan(temperature_2m_min) THEN 1 ELSE 0 END) + (CASE WHEN isnan(temperature_2m_mean) THEN 1 ELSE 0 END) + (CASE WHEN isnan(apparent_temperature_max) THEN 1 ELSE 0 END) + (CASE WHEN isnan(apparent_temperature_min) THEN 1 ELSE 0 END) + (CASE WHEN isnan(apparent_temperature_mean) THEN 1 ELSE 0 END) + (CASE WHEN isnan(daylight_duration) THEN 1 ELSE 0 END) + (CASE WHEN isnan(sunshine_duration) THEN 1 ELSE 0 END) + (CASE WHEN isnan(precipitation_sum) THEN 1 ELSE 0 END) + (CASE WHEN isnan(rain_sum) THEN 1 ELSE 0 END) + (CASE WHEN isnan(precipitation_hours) THEN 1 ELSE 0 END) + (CASE WHEN isnan(wind_speed_10m_max) THEN 1 ELSE 0 END) + (CASE WHEN isnan(wind_gusts_10m_max) THEN 1 ELSE 0 END) + (CASE WHEN isnan(wind_direction_10m_dominant) THEN 1 ELSE 0 END) + (CASE WHEN isnan(shortwave_radiation_sum) THEN 1 ELSE 0 END) + (CASE WHEN isnan(et0_fao_evapotranspiration) THEN 1 ELSE 0 END)) * copies)::BIGINT AS nan_values,
           (sum(copies) - count(*))::BIGINT AS exact_repeats,
           sum(CASE WHEN d IS NOT NULL AND epoch_us(ingested_at) - epoch_us(d::TIMESTAMP) > 172800000000 THEN copies ELSE 0 END)::BIGINT AS late_rows
    FROM dr GROUP BY location_id
), corrected AS (
    SELECT location_id, count(*)::BIGINT AS corrected_days FROM (
        SELECT location_id, d FROM dr WHERE d IS NOT NULL GROUP BY location_id, d HAVING count(*) > 1
    ) GROUP BY location_id
)
SELECT p.location_id, row_count, bad_dates, missing_mean_temp, nan_values, exact_repeats,
       coalesce(corrected_days, 0)::BIGINT AS corrected_days, late_rows,
       p.location_id IN (SELECT location_id FROM weather_sites) AS listed
FROM per_site p LEFT JOIN corrected USING (location_id)
