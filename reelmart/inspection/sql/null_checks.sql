-- Whether every movie has an id, a title and a year.
-- uses: data_quality_report
FROM data_quality_report WHERE category = 'NULL Checks'
