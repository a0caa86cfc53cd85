-- Each distinct name of each of a movie's lists.
-- uses: name_mentions
SELECT DISTINCT * EXCLUDE (place) FROM name_mentions
