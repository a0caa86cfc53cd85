-- Every fact row, and whether the stored year dimension has its year.
-- uses: fact_movie_performance, dim_time
SELECT movie_title, time_id, year IS NOT NULL AS year_known
FROM fact_movie_performance LEFT JOIN dim_time USING (time_id)
