-- How each delivered file fared.
-- uses: load_rejects
SELECT
    file_id,
    count(*) FILTER (line_no <> 1) AS rows_parsed,
    rows_parsed - count(reason) AS rows_loaded,
    count(reason) AS rows_rejected,
    min(line_no) FILTER (reason IS NOT NULL) AS first_error_line,
    if(rows_rejected = 0, 'LOADED', if(rows_loaded = 0, 'LOAD_FAILED', 'PARTIALLY_LOADED'))
        AS status
FROM landing_lines
LEFT JOIN load_rejects USING (file_id, line_no)
GROUP BY file_id
