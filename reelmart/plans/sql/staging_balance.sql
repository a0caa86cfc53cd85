-- What became of every raw row.
-- uses: keyed_entries, stg_movies_cleaned, stg_movies_enriched, data_quality_report
SELECT
    (SELECT count(*) FROM movies_raw) AS raw_rows,
    (SELECT count(*) FROM movies_raw) - (SELECT count(*) FROM keyed_entries) AS missing_key_rows,
    (SELECT count(*) - count(DISTINCT (movie_title, release_year)) FROM keyed_entries)
        AS duplicate_rows,
    (SELECT count(*) FROM stg_movies_cleaned) AS cleaned_rows,
    (SELECT count(*) FROM stg_movies_enriched) AS enriched_rows,
    count(*) AS report_rows,
    count(*) FILTER (status = 'FAIL') AS failed_checks
FROM data_quality_report
