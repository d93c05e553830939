SELECT location_id, d AS record_date, weather_code, temperature_2m_max, temperature_2m_min, temperature_2m_mean, apparent_temperature_max, apparent_temperature_min, apparent_temperature_mean, daylight_duration, sunshine_duration, precipitation_sum, rain_sum, precipitation_hours, wind_speed_10m_max, wind_gusts_10m_max, wind_direction_10m_dominant, shortwave_radiation_sum, et0_fao_evapotranspiration, ingested_at, versions::INTEGER AS versions FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id, d ORDER BY ingested_at DESC, weather_code DESC NULLS LAST, temperature_2m_max DESC NULLS LAST, temperature_2m_min DESC NULLS LAST, temperature_2m_mean DESC NULLS LAST, apparent_temperature_max DESC NULLS LAST, apparent_temperature_min DESC NULLS LAST, apparent_temperature_mean DESC NULLS LAST, daylight_duration DESC NULLS LAST, sunshine_duration DESC NULLS LAST, precipitation_sum DESC NULLS LAST, rain_sum DESC NULLS LAST, precipitation_hours DESC NULLS LAST, wind_speed_10m_max DESC NULLS LAST, wind_gusts_10m_max DESC NULLS LAST, wind_direction_10m_dominant DESC NULLS LAST, shortwave_radiation_sum DESC NULLS LAST, et0_fao_evapotranspiration DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY location_id, d) AS versions
    FROM typed
) WHERE rn = 1
