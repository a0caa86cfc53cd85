-- The lowest, highest and mean audience rating beside their usual values.
-- uses: data_quality_report
FROM data_quality_report WHERE category = 'Statistics'
