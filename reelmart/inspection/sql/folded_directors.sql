-- Each director's spelling beside the lower-case form on which the bridge matches.
-- uses: dim_directors
SELECT director_name, lower(director_name) AS folded FROM dim_directors
