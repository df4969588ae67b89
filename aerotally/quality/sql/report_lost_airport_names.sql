WITH fates AS (
    SELECT stopover_en AS airport_name, count(ident) > 0 AS survives
    FROM passenger_stopovers LEFT JOIN listed_airfields ON ident = substr(stopover_code, 4)
    WHERE place_level = 'airport' GROUP BY stopover_en
)
SELECT airport_name, count(*) OVER () AS names_before, count(*) FILTER (survives) OVER () AS names_after,
       count(*) FILTER (NOT survives) OVER () AS names_lost
FROM fates QUALIFY NOT survives
