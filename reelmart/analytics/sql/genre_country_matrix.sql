-- The fact per genre, country and film era.
-- uses: fact_movie_performance, bridge_movie_genre, bridge_movie_country, dim_time
SELECT
    genre_name, country_name, era,
    count(*) AS movies,
    sum(box_office_millions) AS total_box_office,
    avg(imdb_rating) AS avg_rating,
    avg(data_quality_score) AS avg_quality_score
FROM fact_movie_performance
JOIN (SELECT DISTINCT movie_id, genre_name FROM bridge_movie_genre) USING (movie_id)
JOIN (SELECT DISTINCT movie_id, country_name FROM bridge_movie_country) USING (movie_id)
JOIN dim_time USING (time_id)
GROUP BY ALL
