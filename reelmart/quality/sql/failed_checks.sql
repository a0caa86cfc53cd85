-- The failed checks of the quality report.
-- uses: data_quality_report
FROM data_quality_report WHERE status = 'FAIL'
