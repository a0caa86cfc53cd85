-- Each actor's movies and years. Consecutive years share the difference to their row number.
-- uses: name_mentions, dim_actors
WITH roles AS (
    SELECT DISTINCT
        name AS actor_name, movie_title, release_year,
        name = first(name) OVER (PARTITION BY movie_title, release_year ORDER BY place) AS leads
    FROM name_mentions
    WHERE dimension = 'dim_actors'
),
years AS (
    SELECT
        actor_name, release_year,
        count(*) AS movies,
        count(*) FILTER (leads) AS lead_movies,
        release_year - lag(release_year) OVER career - 1 AS gap,
        release_year - row_number() OVER career AS run
    FROM roles
    GROUP BY actor_name, release_year
    WINDOW career AS (PARTITION BY actor_name ORDER BY release_year)
)
SELECT
    actor_id, actor_name,
    sum(movies)::BIGINT AS movies,
    sum(lead_movies)::BIGINT AS lead_movies,
    min(release_year) AS first_year,
    max(release_year) AS last_year,
    count(*) AS active_years,
    ifnull(max(gap), 0) AS longest_gap,
    max(streak) AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY actor_name, run) AS streak FROM years)
JOIN dim_actors USING (actor_name)
GROUP BY actor_id, actor_name
