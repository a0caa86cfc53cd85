-- Whether every movie has an id of its own.
-- uses: data_quality_report
FROM data_quality_report WHERE category = 'Duplicates'
