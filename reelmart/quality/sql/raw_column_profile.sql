-- Counts and range of each data column; the range of a text column is that of its lengths.
WITH data_columns AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE movies_raw)
    WHERE column_name <> 'loaded_at'
),
cells AS (
    SELECT *, 1 AS one
    FROM (SELECT COLUMNS(*)::TEXT FROM movies_raw)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(one) AS total_rows,
    total_rows - count(cell) AS null_rows,
    100.0 * null_rows / nullif(total_rows, 0) AS null_pct,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_rows,
    count(DISTINCT cell) AS distinct_values,
    min(if(is_text, length(cell), try_cast(cell AS DOUBLE))) AS min_value,
    max(if(is_text, length(cell), try_cast(cell AS DOUBLE))) AS max_value
FROM data_columns
LEFT JOIN cells USING (column_name)
GROUP BY column_name
