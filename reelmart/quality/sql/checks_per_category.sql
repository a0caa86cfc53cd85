-- Passed and failed checks per category.
-- uses: data_quality_report
SELECT
    category,
    count(*) FILTER (status = 'PASS') AS passed,
    count(*) FILTER (status = 'FAIL') AS failed
FROM data_quality_report
GROUP BY category
HAVING passed + failed > 0
