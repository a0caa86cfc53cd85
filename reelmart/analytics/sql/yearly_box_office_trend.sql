-- Takings per release year, against the calendar years before it.
-- uses: fact_movie_performance
WITH years AS (
    SELECT
        time_id AS year,
        count(*) AS movies,
        sum(box_office_millions) AS total_box_office,
        median(box_office_millions) FILTER (box_office_millions > 0) AS median_box_office
    FROM fact_movie_performance
    GROUP BY time_id
)
SELECT
    y.*,
    sum(e.total_box_office) FILTER (e.year = y.year - 1) AS previous_year_total,
    sum(e.total_box_office) FILTER (e.year >= y.year - 4) AS five_year_total,
    sum(e.total_box_office) AS running_total
FROM years AS y
JOIN years AS e ON e.year <= y.year
GROUP BY ALL
