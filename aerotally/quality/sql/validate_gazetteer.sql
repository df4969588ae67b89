SELECT gazetteer_id, 'missing_ident' AS problem, ident FROM gazetteer WHERE coalesce(ident, '') = ''
UNION ALL
SELECT gazetteer_id, 'duplicate_ident', ident FROM gazetteer
WHERE ident <> '' QUALIFY count(*) OVER (PARTITION BY ident) > 1
UNION ALL
SELECT gazetteer_id, 'missing_position', ident FROM gazetteer WHERE latitude_deg IS NULL OR longitude_deg IS NULL
UNION ALL
SELECT gazetteer_id, 'impossible_position', ident FROM gazetteer
WHERE latitude_deg IS NOT NULL AND longitude_deg IS NOT NULL AND (abs(latitude_deg) > 90 OR abs(longitude_deg) > 180)
UNION ALL
SELECT gazetteer_id, 'unknown_country', ident
FROM gazetteer ANTI JOIN area_codes ON place_code = iso_country AND regexp_full_match(place_code, '[A-Z]{2}')
