-- Takings, mean rating and awards per decade.
-- uses: fact_movie_performance, dim_time
SELECT
    decade,
    sum(box_office_millions) AS total_box_office,
    avg(imdb_rating) AS avg_rating,
    sum(oscars_won)::BIGINT AS total_oscars
FROM fact_movie_performance JOIN dim_time USING (time_id)
GROUP BY ALL
ORDER BY ALL
