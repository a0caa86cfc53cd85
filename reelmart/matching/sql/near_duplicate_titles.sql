-- Compares all titles of one year and director. DuckDB's levenshtein counts bytes, so each
-- character is first replaced by one byte: its place among the pair's distinct characters.
-- uses: stg_movies_cleaned
WITH pairs AS (
    SELECT
        release_year,
        a.movie_title AS title_a, b.movie_title AS title_b,
        a.movie_id AS movie_id_a, b.movie_id AS movie_id_b,
        regexp_extract_all(lower(title_a), '(?s).') AS letters_a,
        regexp_extract_all(lower(title_b), '(?s).') AS letters_b,
        list_sort(list_distinct(letters_a || letters_b)) AS alphabet
    FROM stg_movies_cleaned AS a JOIN stg_movies_cleaned AS b USING (release_year, director_raw)
    WHERE a.movie_title < b.movie_title
        AND abs(length(lower(a.movie_title)) - length(lower(b.movie_title))) <= 2
        AND levenshtein(lower(a.movie_title), lower(b.movie_title)) <= 8
)
SELECT
    release_year, title_a, title_b, movie_id_a, movie_id_b,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '')
    )::INT AS distance
FROM pairs
WHERE distance <= 2
