-- The files whose numbered data lines are those of a file with a smaller id.
SELECT file_id, min(file_id) OVER (PARTITION BY content) AS copy_of, len(content) AS data_lines
FROM (
    SELECT file_id, list((line_no, line) ORDER BY line_no) AS content
    FROM landing_lines
    WHERE line_no <> 1
    GROUP BY file_id
)
QUALIFY file_id <> copy_of
