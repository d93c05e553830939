, monthly AS (
    SELECT district, yr, mo, sum(et0_fao_evapotranspiration) AS s, count(et0_fao_evapotranspiration) AS n
    FROM dtyped GROUP BY ALL HAVING count(et0_fao_evapotranspiration) > 0
), baseline AS (
    SELECT district, mo, sum(s) / sum(n) AS baseline FROM monthly WHERE yr BETWEEN 2010 AND 2019 GROUP BY ALL
)
SELECT district, yr AS year, mo AS month, s / n AS mean_et0, baseline, s / n - baseline AS anomaly
FROM monthly LEFT JOIN baseline USING (district, mo)
