-- uses: dim_municipality
SELECT * FROM dim_municipality
