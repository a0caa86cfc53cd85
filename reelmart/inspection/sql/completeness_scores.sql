-- Each movie's completeness, which only its number of ratings can lower.
-- uses: fact_movie_performance
SELECT
    movie_title, time_id,
    rating_sources_count, data_quality_score
FROM fact_movie_performance
