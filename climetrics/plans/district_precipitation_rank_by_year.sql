, annual AS (
    SELECT district, yr, sum(round(precipitation_sum * 100)::HUGEINT) AS s100
    FROM dtyped GROUP BY district, yr HAVING count(precipitation_sum) > 0
)
SELECT yr AS year, district, s100::DOUBLE / 100 AS total_precipitation_mm, rank::INTEGER AS rank FROM (
    SELECT *, rank() OVER (PARTITION BY yr ORDER BY s100 DESC) AS rank FROM annual
) WHERE rank <= 5
