-- The pieces that are left as names once the empty ones are dropped.
-- uses: name_mentions
SELECT movie_id, name AS genre_name FROM name_mentions WHERE dimension = 'dim_genres'
