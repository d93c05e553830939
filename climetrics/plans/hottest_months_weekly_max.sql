, monthly AS (
    SELECT yr, mo, sum(round(temperature_2m_max * 100)::HUGEINT) AS s, count(temperature_2m_max) AS n
    FROM typed GROUP BY ALL HAVING count(temperature_2m_max) > 0
), hottest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY yr ORDER BY s::DOUBLE / n DESC, mo) AS rn
        FROM monthly
    ) WHERE rn <= 3
)
SELECT yr AS year, mo AS month, ((day(d) - 1) // 7 + 1)::INTEGER AS week_of_month,
       max(temperature_2m_max) AS weekly_max_temp
FROM typed JOIN hottest USING (yr, mo)
GROUP BY ALL
