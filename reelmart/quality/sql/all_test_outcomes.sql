-- All 97 tests: the declared ones and the three assertions.
-- uses: staging_test_outcomes, mart_test_outcomes, wrong_movie_count, checked_links
FROM staging_test_outcomes
UNION ALL
FROM mart_test_outcomes
UNION ALL
SELECT model, '*', test, failures, if(failures = 0, 'PASS', 'FAIL')
FROM (VALUES
    ('dim_movies', 'assert_movie_count', (SELECT count(*) FROM wrong_movie_count)),
    ('dim_movies', 'assert_no_orphan_bridges', (
        SELECT count(DISTINCT bridge_table) FROM checked_links ANTI JOIN dim_movies USING (movie_id)
    )),
    ('fact_movie_performance', 'assert_rating_consistency', (
        SELECT count(*) FROM fact_movie_performance
        WHERE is_masterpiece = if(imdb_rating >= 9, 0, 1)
    ))
) AS assertions (model, test, failures)
