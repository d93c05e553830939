SELECT district, yr AS year,
       CASE WHEN mo BETWEEN 4 AND 8 THEN 'Apr-Aug' ELSE 'Sep-Mar' END AS season,
       CASE WHEN count(et0_fao_evapotranspiration) > 0 THEN (CASE WHEN sum(round(et0_fao_evapotranspiration * 100)::HUGEINT) >= 0 THEN ((2 * sum(round(et0_fao_evapotranspiration * 100)::HUGEINT) * 100 + 100 * count(et0_fao_evapotranspiration)) // (200 * count(et0_fao_evapotranspiration))) ELSE -((2 * (-sum(round(et0_fao_evapotranspiration * 100)::HUGEINT)) * 100 + 100 * count(et0_fao_evapotranspiration)) // (200 * count(et0_fao_evapotranspiration))) END)::DOUBLE / 100 END AS avg_evapotranspiration
FROM dtyped
WHERE et0_fao_evapotranspiration IS NOT NULL
GROUP BY ALL
