-- uses: seasons_by_stage, dim_municipality
SELECT municipality_id, season_year, rain_mm, et0_mm
FROM seasons_by_stage SEMI JOIN dim_municipality USING (municipality_id)
WHERE stage <= 2
QUALIFY stage = max(stage) OVER (PARTITION BY municipality_id, season_year)
