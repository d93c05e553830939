SELECT district,
       ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][
         (floor((((wind_direction_10m_dominant % 360) + 360) % 360 + 22.5) / 45)::BIGINT % 8) + 1] AS sector,
       count(*)::BIGINT AS row_count, avg(wind_speed_10m_max) AS mean_wind_speed
FROM obs JOIN lookup USING (location_id)
WHERE wind_direction_10m_dominant IS NOT NULL
GROUP BY ALL
