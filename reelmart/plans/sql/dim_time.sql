-- The release years that occur, with their periods.
-- uses: stg_movies_enriched
SELECT DISTINCT
    release_year AS time_id,
    release_year AS year,
    decade,
    CASE
        WHEN decade >= 2000 THEN 'Modern Era'
        WHEN decade >= 1980 THEN 'Blockbuster Era'
        WHEN decade >= 1960 THEN 'New Hollywood Era'
        ELSE 'Classic Era'
    END AS era,
    if(decade < 2000, '20th Century', '21st Century') AS century,
    if(decade < 1950, 'Pre-1950s', if(decade < 2010, decade || 's', '2010s+')) AS decade_label
FROM stg_movies_enriched
