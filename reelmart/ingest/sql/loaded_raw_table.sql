-- The raw table's data columns after a full load of the delivery.
-- uses: loaded_lines
SELECT * EXCLUDE (file_id, line_no) FROM loaded_lines
