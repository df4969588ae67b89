WITH sources AS (
    SELECT 1 AS precedence, 'override' AS position_source, airport_code, latitude_deg, longitude_deg, iso_country
    FROM airport_overrides WHERE abs(latitude_deg) <= 90 AND abs(longitude_deg) <= 180
    QUALIFY row_number() OVER (PARTITION BY airport_code ORDER BY entered_at DESC, override_id DESC) = 1
    UNION ALL SELECT 2, 'ident', airport_code, latitude_deg, longitude_deg, iso_country FROM placed_airports
    UNION ALL SELECT 3, 'name', airport_code, latitude_deg, longitude_deg, iso_country FROM name_matches
    UNION ALL SELECT 4, 'none', airport_code, NULL, NULL, NULL FROM airports
)
SELECT dense_rank() OVER (ORDER BY airport_code) - 1 AS airport_id, airport_code, airport_name,
       s.latitude_deg AS latitude, s.longitude_deg AS longitude, s.iso_country AS country_code, position_source
FROM airports JOIN sources s USING (airport_code)
QUALIFY precedence = min(precedence) OVER (PARTITION BY airport_code)
