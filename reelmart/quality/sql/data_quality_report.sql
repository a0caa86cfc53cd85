-- The thirteen checks, with 95 movies expected. Enrichment keeps every row and every rating.
-- uses: stg_movies_enriched
WITH measured AS (
    SELECT unnest([
        ('Row Counts', 'Total Rows (Cleaned)', count(*)::DOUBLE, 95),
        ('Row Counts', 'Total Rows (Enriched)', count(*), 95),
        ('NULL Checks', 'NULL movie_id', count(*) - count(movie_id), 0),
        ('NULL Checks', 'NULL movie_title', count(*) - count(movie_title), 0),
        ('NULL Checks', 'NULL release_year', count(*) - count(release_year), 0),
        ('Duplicates', 'Duplicate movie_id', count(*) - count(DISTINCT movie_id), 0),
        ('Range Checks', 'IMDb Range (0-10)',
            count(*) FILTER (imdb_rating NOT BETWEEN 0 AND 10), 0),
        ('Range Checks', 'RT Range (0-100)',
            count(*) FILTER (rotten_tomatoes_pct NOT BETWEEN 0 AND 100), 0),
        ('Statistics', 'Min IMDb', round(min(imdb_rating)::DECIMAL(28, 10), 2), 7),
        ('Statistics', 'Max IMDb', round(max(imdb_rating)::DECIMAL(28, 10), 2), 10),
        ('Statistics', 'Avg IMDb', round(avg(imdb_rating)::DECIMAL(28, 10), 2), 8),
        ('Enrichment', 'Rating Category', count(rating_category), 95),
        ('Enrichment', 'Decade Populated', count(decade), 95)
    ]) AS line
    FROM stg_movies_enriched
)
SELECT
    line[1] AS category, line[2] AS check_name, line[3] AS value, line[4]::DOUBLE AS expected,
    if(category = 'Statistics', 'INFO', if(value = expected, 'PASS', 'FAIL')) AS status
FROM measured
