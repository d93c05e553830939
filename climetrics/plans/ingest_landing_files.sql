WITH lines AS (
    -- Content lines of landing files: CR dropped, fields split outside quotes, unquoted and trimmed.
    SELECT file_name, line_no,
           CASE WHEN lower(regexp_extract(file_name, '[^/]*$')) LIKE '%location%' THEN 'site' ELSE 'weather' END AS kind,
           list_transform(regexp_extract_all(regexp_replace(line, '\r$', ''), '(?:^|,)("[^"]*"|[^,]*)', 1),
                          lambda f: trim(replace(trim(f), '"', ''))) AS fields,
           regexp_replace(line, '\r$', '') AS text
    FROM landing_lines
), content AS (
    SELECT * FROM lines WHERE trim(text) <> '' AND lower(fields[1]) <> 'location_id'
), checked AS (
    SELECT *,
        CASE WHEN kind = 'weather' AND len(fields) < 14 THEN 'short_row'
             WHEN kind = 'site' AND len(fields) < 8 THEN 'short_row'
             WHEN fields[1] = '' THEN 'missing_id'
             WHEN NOT regexp_full_match(fields[1], '[+-]?\d+') OR TRY_CAST(fields[1] AS BIGINT) IS NULL THEN 'bad_id'
             WHEN kind = 'weather' AND fields[2] = '' THEN 'missing_date'
             WHEN kind = 'weather' AND NOT coalesce(regexp_full_match(fields[2], '\d{1,2}/\d{1,2}/\d{4}')
                  AND try_strptime(fields[2], '%d/%m/%Y') IS NOT NULL, false) THEN 'bad_date'
             WHEN kind = 'site' AND fields[8] = '' THEN 'missing_name'
        END AS reason
    FROM content
)
SELECT file_name,
       line_no,
       TRY_CAST(fields[1] AS BIGINT) AS location_id,
       try_strptime(fields[2], '%d/%m/%Y')::DATE AS record_date,
       CASE WHEN regexp_full_match(fields[3], '[+-]?\d+') THEN TRY_CAST(fields[3] AS INTEGER) END AS weather_code,
       CASE WHEN regexp_full_match(fields[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[4] AS DOUBLE) END AS temperature_2m_max,
       CASE WHEN regexp_full_match(fields[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[5] AS DOUBLE) END AS temperature_2m_min,
       CASE WHEN regexp_full_match(fields[6], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[6] AS DOUBLE) END AS temperature_2m_mean,
       CASE WHEN regexp_full_match(fields[7], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[7] AS DOUBLE) END AS apparent_temperature_max,
       CASE WHEN regexp_full_match(fields[8], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[8] AS DOUBLE) END AS apparent_temperature_min,
       CASE WHEN regexp_full_match(fields[9], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[9] AS DOUBLE) END AS apparent_temperature_mean,
       CASE WHEN regexp_full_match(fields[10], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[10] AS DOUBLE) END AS daylight_duration,
       CASE WHEN regexp_full_match(fields[11], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[11] AS DOUBLE) END AS sunshine_duration,
       CASE WHEN regexp_full_match(fields[12], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[12] AS DOUBLE) END AS precipitation_sum,
       CASE WHEN regexp_full_match(fields[13], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[13] AS DOUBLE) END AS rain_sum,
       CASE WHEN regexp_full_match(fields[14], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[14] AS DOUBLE) END AS precipitation_hours,
       CASE WHEN regexp_full_match(fields[15], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[15] AS DOUBLE) END AS wind_speed_10m_max,
       CASE WHEN regexp_full_match(fields[16], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[16] AS DOUBLE) END AS wind_gusts_10m_max,
       CASE WHEN regexp_full_match(fields[17], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[17] AS DOUBLE) END AS wind_direction_10m_dominant,
       CASE WHEN regexp_full_match(fields[18], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[18] AS DOUBLE) END AS shortwave_radiation_sum,
       CASE WHEN regexp_full_match(fields[19], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[19] AS DOUBLE) END AS et0_fao_evapotranspiration,
       nullif(fields[20], '') AS sunrise,
       nullif(fields[21], '') AS sunset
FROM checked WHERE kind = 'weather' AND reason IS NULL
