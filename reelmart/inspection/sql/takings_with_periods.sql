-- Each movie's takings with the periods that the stored year dimension gives it.
-- uses: fact_movie_performance, dim_time
SELECT movie_title, time_id, box_office_millions, decade, era, century
FROM fact_movie_performance JOIN dim_time USING (time_id)
