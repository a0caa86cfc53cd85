-- Whether the audience ratings and critics' approvals are on their scales.
-- uses: data_quality_report
FROM data_quality_report WHERE category = 'Range Checks'
