, may AS (
    SELECT * FROM dtyped WHERE mo = 5
      AND et0_fao_evapotranspiration IS NOT NULL AND precipitation_hours IS NOT NULL
      AND sunshine_duration IS NOT NULL AND wind_speed_10m_max IS NOT NULL
)
SELECT district, count(*)::BIGINT AS row_count,
       CASE WHEN count(*) >= 2 AND min(precipitation_hours) < max(precipitation_hours)
                 AND min(et0_fao_evapotranspiration) < max(et0_fao_evapotranspiration)
            THEN corr(et0_fao_evapotranspiration, precipitation_hours) END AS corr_precipitation_hours,
       CASE WHEN count(*) >= 2 AND min(sunshine_duration) < max(sunshine_duration)
                 AND min(et0_fao_evapotranspiration) < max(et0_fao_evapotranspiration)
            THEN corr(et0_fao_evapotranspiration, sunshine_duration) END AS corr_sunshine_duration,
       CASE WHEN count(*) >= 2 AND min(wind_speed_10m_max) < max(wind_speed_10m_max)
                 AND min(et0_fao_evapotranspiration) < max(et0_fao_evapotranspiration)
            THEN corr(et0_fao_evapotranspiration, wind_speed_10m_max) END AS corr_wind_speed
FROM may GROUP BY district
