SELECT stopover_en AS airport_name, count(DISTINCT stopover_code) AS code_count, min(stopover_code) AS first_code
FROM passenger_stopovers
WHERE place_level = 'airport' AND NOT ends_with(coalesce(stopover_en, ''), 'Airport') GROUP BY ALL
