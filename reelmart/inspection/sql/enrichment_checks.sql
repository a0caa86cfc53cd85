-- Whether the expected number of movies got a rating class and a decade.
-- uses: data_quality_report
FROM data_quality_report WHERE category = 'Enrichment'
