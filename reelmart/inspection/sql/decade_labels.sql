-- Each year's decade as charts label it.
-- uses: dim_time
SELECT year, decade_label FROM dim_time
