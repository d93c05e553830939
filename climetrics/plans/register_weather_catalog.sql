SELECT location_id, record_date, temperature_2m_max, temperature_2m_mean, precipitation_hours,
       et0_fao_evapotranspiration AS evapotranspiration
FROM daily_weather
