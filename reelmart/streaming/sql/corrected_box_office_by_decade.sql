-- Takings per decade after all corrections.
-- uses: merged_movies
SELECT
    release_year - (release_year % 10 + 10) % 10 AS decade,
    count(*) AS movies,
    ifnull(sum(box_office_millions), 0) AS total_box_office,
    avg(imdb_rating) AS avg_rating,
    ifnull(sum(oscars_won), 0)::BIGINT AS total_oscars
FROM merged_movies
GROUP BY ALL
