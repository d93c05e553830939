SELECT yr AS year, mo AS month, sum(precipitation_hours) AS total_precipitation_hours
FROM typed
GROUP BY yr, mo
HAVING sum(precipitation_hours) > 0
ORDER BY total_precipitation_hours DESC, year, month
LIMIT 1
