WITH released AS (
    SELECT DISTINCT file_name, line_no, line, landed_at FROM landing_lines JOIN landing_files USING (file_name)
)
SELECT * FROM released
