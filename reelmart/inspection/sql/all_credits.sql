-- The acting and the directing credits in one list, repeats kept.
-- uses: name_mentions
SELECT movie_id, if(dimension = 'dim_actors', 'actor', 'director') AS role, name
FROM name_mentions
WHERE dimension IN ('dim_actors', 'dim_directors')
