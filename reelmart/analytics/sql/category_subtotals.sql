-- Totals for every subset of the five classes.
-- uses: stg_movies_enriched
SELECT
    ifnull(m.era, 'All') AS era,
    ifnull(m.rating_category, 'All') AS rating_category,
    ifnull(m.box_office_category, 'All') AS box_office_category,
    ifnull(m.oscar_category, 'All') AS oscar_category,
    ifnull(m.runtime_category, 'All') AS runtime_category,
    count(*) AS movies,
    sum(box_office_millions) AS total_box_office,
    sum(oscars_won)::BIGINT AS total_oscars,
    avg(imdb_rating) AS avg_rating
FROM stg_movies_enriched AS m
GROUP BY CUBE (
    m.era, m.rating_category, m.box_office_category, m.oscar_category, m.runtime_category
)
HAVING movies > 0
