-- Each year's era as the year dimension names it.
-- uses: dim_time
SELECT year, era FROM dim_time
