SELECT district, yr AS year, mo AS month, count(*)::BIGINT AS row_count,
       sum(precipitation_sum) AS precipitation_mm, sum(et0_fao_evapotranspiration) AS et0_mm,
       sum(precipitation_sum) - sum(et0_fao_evapotranspiration) AS balance_mm
FROM dtyped
WHERE precipitation_sum IS NOT NULL AND et0_fao_evapotranspiration IS NOT NULL
GROUP BY district, yr, mo
