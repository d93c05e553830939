, periods AS (
    SELECT location_id, min(d) AS f, max(d) AS l FROM typed GROUP BY location_id
), years AS (
    SELECT location_id, f, l, unnest(range(year(f), year(l) + 1)) AS y FROM periods
), reported AS (
    SELECT location_id, yr, count(DISTINCT d) AS n FROM typed GROUP BY location_id, yr
)
SELECT years.location_id, y::INTEGER AS year,
       (least(l, make_date(y, 12, 31)) - greatest(f, make_date(y, 1, 1)) + 1)::INTEGER AS expected_days,
       coalesce(n, 0)::INTEGER AS reported_days,
       coalesce(n, 0) / (least(l, make_date(y, 12, 31)) - greatest(f, make_date(y, 1, 1)) + 1) AS completeness
FROM years LEFT JOIN reported ON reported.location_id = years.location_id AND reported.yr = years.y
