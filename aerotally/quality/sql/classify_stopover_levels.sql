SELECT stopover_code, place_level, CASE WHEN place_level = 'airport' THEN substr(stopover_code, 4) END AS ident,
       count(*) AS row_count
FROM airport_obs JOIN levels ON code IS NOT DISTINCT FROM stopover_code GROUP BY ALL
