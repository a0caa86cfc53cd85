-- Placeholder classes, and award counts outside 0 to 11.
-- uses: stg_movies_enriched
SELECT 'stg_movies_enriched' AS model, column_name, value, count(*) AS n_records
FROM stg_movies_enriched
    UNPIVOT (value FOR column_name IN (rating_category, box_office_category, oscar_category))
WHERE value IN ('No Rating', 'Unknown')
GROUP BY ALL
UNION ALL
SELECT 'movies_raw', 'oscars_won', oscars_won::TEXT, count(*)
FROM movies_raw
WHERE oscars_won NOT BETWEEN 0 AND 11
GROUP BY ALL
