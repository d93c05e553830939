, may AS (
    SELECT * FROM typed WHERE mo = 5 AND location_id IN (SELECT location_id FROM weather_sites)
), complete AS (
    SELECT * FROM may WHERE precipitation_hours IS NOT NULL AND sunshine_duration IS NOT NULL
      AND wind_speed_10m_max IS NOT NULL AND et0_fao_evapotranspiration IS NOT NULL
), thr AS (
    SELECT min(v) AS threshold FROM (
        SELECT et0_fao_evapotranspiration AS v,
               count(*) OVER (ORDER BY et0_fao_evapotranspiration RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
               count(*) OVER () AS n
        FROM may WHERE et0_fao_evapotranspiration IS NOT NULL
    ) WHERE cum * 100 >= 25 * n
)
SELECT location_id, d AS record_date, precipitation_hours, sunshine_duration, wind_speed_10m_max,
       et0_fao_evapotranspiration AS et0,
       CASE WHEN et0_fao_evapotranspiration < (SELECT threshold FROM thr) THEN 4 ELSE 1 END::INTEGER AS weight
FROM complete
