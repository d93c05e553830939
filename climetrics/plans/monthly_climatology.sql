SELECT district, mo AS month,
       avg(temperature_2m_mean) AS mean_temperature,
       avg(precipitation_sum) AS mean_precipitation_mm,
       avg(et0_fao_evapotranspiration) AS mean_et0,
       count(DISTINCT yr)::INTEGER AS years
FROM dtyped GROUP BY district, mo
