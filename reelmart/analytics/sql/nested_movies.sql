-- Each movie with the sorted, distinct names of all movies that have its id.
-- uses: stg_movies_enriched, name_mentions
WITH lists AS (
    SELECT
        movie_id,
        list(DISTINCT name) FILTER (dimension = 'dim_genres') AS genres,
        list(DISTINCT name) FILTER (dimension = 'dim_actors') AS actors,
        list(DISTINCT name) FILTER (dimension = 'dim_directors') AS directors,
        list(DISTINCT name) FILTER (dimension = 'dim_countries') AS countries,
        list(DISTINCT name) FILTER (dimension = 'dim_languages') AS languages
    FROM name_mentions
    GROUP BY movie_id
)
SELECT
    movie_id, movie_title, release_year, decade, imdb_rating, box_office_millions,
    list_sort(ifnull(COLUMNS(['genres', 'actors', 'directors', 'countries', 'languages']), []))
FROM stg_movies_enriched
LEFT JOIN lists USING (movie_id)
