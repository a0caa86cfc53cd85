-- The fact per member of the director dimension.
-- uses: fact_movie_performance, bridge_movie_director, dim_directors
SELECT
    director_id, director_name,
    count(*) AS movies,
    min(time_id) AS first_year,
    max(time_id) AS last_year,
    avg(avg_rating_normalized) AS avg_score,
    sum(box_office_millions) AS total_box_office,
    sum(oscars_won)::BIGINT AS total_oscars,
    first(movie_title ORDER BY box_office_millions DESC, movie_title) AS top_movie
FROM fact_movie_performance
JOIN (SELECT DISTINCT movie_id, director_id FROM bridge_movie_director) USING (movie_id)
JOIN dim_directors USING (director_id)
GROUP BY ALL
