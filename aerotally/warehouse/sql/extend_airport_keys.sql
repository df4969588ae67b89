SELECT code AS airport_code, row_number() OVER (ORDER BY min(release_no), code) - 1 AS airport_id,
       min(release_no) AS first_release
FROM (SELECT unnest([origin_code, stopover_code]) AS code, release_no FROM all_rows WHERE table_name <> 'territory_obs')
JOIN levels USING (code)
WHERE place_level = 'airport' GROUP BY code
