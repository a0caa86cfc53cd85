-- Each data line with its fields, unpadded and unquoted; null where the quoting is broken.
SELECT
    file_id, line_no, line,
    if(
        regexp_full_match(line || ',', '( *("([^"]|"")*" *|[^", ][^,]*|),)*'),
        list_transform(
            regexp_extract_all(line || ',', ' *("(?:[^"]|"")*"|[^", ][^,]*|) *,', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), rtrim(field, ' '))
        ),
        NULL
    ) AS fields
FROM landing_lines
WHERE line_no <> 1
