SELECT lookup.district, year(d)::INTEGER AS year, month(d)::INTEGER AS month,
       CASE WHEN count(shortwave_radiation_sum) > 0 THEN
         ((2000 * count_if(shortwave_radiation_sum > 15) + count(shortwave_radiation_sum))
           // (2 * count(shortwave_radiation_sum)))::DOUBLE / 10 END AS pct_high_radiation
FROM obs LEFT JOIN lookup USING (location_id)
GROUP BY ALL
