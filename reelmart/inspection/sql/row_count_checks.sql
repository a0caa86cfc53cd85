-- Whether both staging relations hold the expected number of movies.
-- uses: data_quality_report
FROM data_quality_report WHERE category = 'Row Counts'
