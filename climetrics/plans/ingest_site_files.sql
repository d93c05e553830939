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
       CASE WHEN regexp_full_match(fields[2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[2] AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(fields[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[3] AS DOUBLE) END AS longitude,
       CASE WHEN regexp_full_match(fields[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(fields[4] AS DOUBLE) END AS elevation,
       CASE WHEN regexp_full_match(fields[5], '[+-]?\d+') THEN TRY_CAST(fields[5] AS INTEGER) END AS utc_offset_seconds,
       nullif(fields[6], '') AS timezone,
       nullif(fields[7], '') AS timezone_abbreviation,
       nullif(fields[8], '') AS city_name
FROM checked WHERE kind = 'site' AND reason IS NULL
