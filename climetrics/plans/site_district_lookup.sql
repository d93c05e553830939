SELECT location_id,
       min(CASE WHEN trim(city_name) <> '' THEN lower(trim(city_name)) END) AS district,
       count(DISTINCT CASE WHEN trim(city_name) <> '' THEN lower(trim(city_name)) END)::INTEGER AS name_count,
       count(*)::INTEGER AS listings
FROM weather_sites
GROUP BY location_id
HAVING count(CASE WHEN trim(city_name) <> '' THEN 1 END) > 0
