SELECT stopover_code AS airport_code, substr(stopover_code, 4) AS ident, min(stopover_en) AS airport_name,
       if(substr(stopover_code, 4) IN (SELECT g.ident FROM gazetteer g), 'no_country', 'no_ident') AS reason,
       count(*) AS row_count
FROM passenger_stopovers ANTI JOIN listed_airfields g ON g.ident = substr(stopover_code, 4)
WHERE place_level = 'airport' GROUP BY stopover_code
