-- Each language's share of all movies of each film era.
-- uses: stg_movies_cleaned, movie_names, dim_languages, dim_time
WITH eras AS (
    SELECT era, count(*) AS era_movies
    FROM stg_movies_cleaned JOIN dim_time ON year = release_year
    GROUP BY era
),
spoken AS (
    SELECT name AS language_name, era, count(*) AS movies
    FROM movie_names JOIN dim_time ON year = release_year
    WHERE dimension = 'dim_languages'
    GROUP BY ALL
),
shares AS (
    SELECT language_name, era, movies, ifnull(movies, 0) / era_movies AS share
    FROM (FROM dim_languages, eras) LEFT JOIN spoken USING (language_name, era)
)
SELECT
    language_name,
    sum(movies)::BIGINT AS movies,
    max(share) FILTER (era = 'Classic Era') AS classic_share,
    max(share) FILTER (era = 'New Hollywood Era') AS new_hollywood_share,
    max(share) FILTER (era = 'Blockbuster Era') AS blockbuster_share,
    max(share) FILTER (era = 'Modern Era') AS modern_share
FROM shares
GROUP BY language_name
