-- Each year's century; 2000 counts to the 21st.
-- uses: dim_time
SELECT year, century FROM dim_time
