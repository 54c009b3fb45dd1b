-- uses: dim_crop
SELECT * FROM dim_crop
