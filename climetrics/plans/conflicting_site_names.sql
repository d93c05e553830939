SELECT location_id,
       list_sort(list_distinct(list(CASE WHEN trim(city_name) <> '' THEN lower(trim(city_name)) END))) AS names,
       count(*)::INTEGER AS listings
FROM weather_sites
GROUP BY location_id
HAVING count(DISTINCT CASE WHEN trim(city_name) <> '' THEN lower(trim(city_name)) END) >= 2
