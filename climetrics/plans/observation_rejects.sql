SELECT location_id, record_date, ingested_at,
       CASE WHEN record_date IS NULL OR trim(record_date) = '' THEN 'missing_date'
            WHEN NOT regexp_full_match(trim(record_date), '\d{1,2}/\d{1,2}/\d{4}') THEN 'bad_format'
            ELSE 'impossible_date' END AS reason
FROM daily_weather
WHERE NOT coalesce(regexp_full_match(trim(record_date), '\d{1,2}/\d{1,2}/\d{4}')
                   AND try_strptime(trim(record_date), '%d/%m/%Y') IS NOT NULL, false)
