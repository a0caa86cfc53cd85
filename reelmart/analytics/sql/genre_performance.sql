-- The fact per genre, with takings both in full and shared out over a movie id's genres.
-- uses: fact_movie_performance, bridge_movie_genre
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS genres
    FROM (SELECT DISTINCT * FROM bridge_movie_genre)
)
SELECT
    genre_id, genre_name,
    count(*) AS movies,
    avg(imdb_rating) AS avg_rating,
    sum(box_office_millions) AS total_box_office,
    sum(box_office_millions / genres) AS allocated_box_office,
    sum(is_masterpiece)::BIGINT AS masterpieces,
    sum(is_blockbuster)::BIGINT AS blockbusters,
    sum(has_oscars)::BIGINT AS oscar_winners
FROM fact_movie_performance JOIN links USING (movie_id)
GROUP BY ALL
