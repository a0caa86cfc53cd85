-- The raw table after a trip through CSV, which turns the spellings of null into nulls.
SELECT * EXCLUDE (loaded_at) REPLACE (
    if(title IN ('', 'NULL', 'null'), NULL, title) AS title,
    if(genres IN ('', 'NULL', 'null'), NULL, genres) AS genres,
    if(director IN ('', 'NULL', 'null'), NULL, director) AS director,
    if(main_actors IN ('', 'NULL', 'null'), NULL, main_actors) AS main_actors,
    if(country IN ('', 'NULL', 'null'), NULL, country) AS country,
    if(language IN ('', 'NULL', 'null'), NULL, language) AS language
)
FROM movies_raw
