-- The lines that don't load.
-- uses: parsed_lines
SELECT file_id, line_no, line, reason, column_name FROM parsed_lines WHERE reason IS NOT NULL
