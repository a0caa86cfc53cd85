-- The raw rows that pass cleaning with a rating off its scale or a negative amount.
-- uses: rows_with_keys
FROM rows_with_keys
WHERE imdb_rating NOT BETWEEN 0 AND 10 OR rotten_tomatoes_pct NOT BETWEEN 0 AND 100
    OR metacritic_score NOT BETWEEN 0 AND 100
    OR runtime_mins < 0 OR oscars_won < 0 OR box_office_millions < 0
