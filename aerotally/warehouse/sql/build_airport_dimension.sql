WITH matched AS (
    SELECT DISTINCT ON (stopover_code) label AS airport_name, stopover_code AS airport_code,
           latitude_deg AS latitude, longitude_deg AS longitude, iso_country AS country_code, country_name
    FROM (SELECT stopover_code, min(stopover_en) AS label FROM passenger_stopovers
          WHERE place_level = 'airport' GROUP BY ALL)
    JOIN listed_airfields ON ident = substr(stopover_code, 4)
    ORDER BY stopover_code, gazetteer_id
)
SELECT *, row_number() OVER (ORDER BY airport_code) - 1 AS airport_id FROM matched
