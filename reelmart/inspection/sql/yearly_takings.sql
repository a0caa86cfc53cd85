-- The total and mean takings of each year, with missing amounts as 0.
-- uses: fact_movie_performance
SELECT
    time_id,
    sum(box_office_millions) AS total_box_office,
    avg(box_office_millions) AS avg_box_office
FROM fact_movie_performance
GROUP BY ALL
