-- The movies per takings class, from the highest class down.
-- uses: stg_movies_enriched
SELECT box_office_category, count(*) AS movies
FROM stg_movies_enriched
GROUP BY box_office_category
ORDER BY max(box_office_millions) DESC
