, checks AS (
    SELECT location_id, raw_date AS record_date, ingested_at, unnest([
        CASE WHEN precipitation_hours < 0 OR precipitation_hours > 24 THEN 'hours_range' END,
        CASE WHEN temperature_2m_min > temperature_2m_max THEN 'min_above_max' END,
        CASE WHEN temperature_2m_min IS NOT NULL AND temperature_2m_max IS NOT NULL
              AND (temperature_2m_mean < temperature_2m_min OR temperature_2m_mean > temperature_2m_max) THEN 'mean_outside' END,
        CASE WHEN sunshine_duration > daylight_duration THEN 'sunshine_above_daylight' END,
        CASE WHEN precipitation_sum IS NOT NULL AND rain_sum IS NOT NULL
              AND (precipitation_sum < 0 OR rain_sum < 0) THEN 'negative_depth' END,
        CASE WHEN rain_sum > precipitation_sum THEN 'rain_above_precipitation' END,
        CASE WHEN wind_gusts_10m_max < wind_speed_10m_max THEN 'gust_below_wind' END,
        CASE WHEN wind_direction_10m_dominant < 0 OR wind_direction_10m_dominant >= 360 THEN 'direction_range' END
    ]) AS failed_check
    FROM obs
)
SELECT location_id, record_date, ingested_at, failed_check FROM checks WHERE failed_check IS NOT NULL
