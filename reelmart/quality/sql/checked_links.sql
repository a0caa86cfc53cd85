-- The rows of the three bridges that are checked for orphans.
-- uses: bridge_movie_genre, bridge_movie_actor, bridge_movie_director
SELECT 'bridge_movie_genre' AS bridge_table, movie_id FROM bridge_movie_genre
UNION ALL SELECT 'bridge_movie_actor', movie_id FROM bridge_movie_actor
UNION ALL SELECT 'bridge_movie_director', movie_id FROM bridge_movie_director
