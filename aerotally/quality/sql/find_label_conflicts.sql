WITH triples (lang, place_code, place_label) AS (
    SELECT 'es', base_code, base_es FROM airport_obs
    UNION SELECT 'en', base_code, base_en FROM airport_obs
    UNION SELECT 'es', stopover_code, stopover_es FROM airport_obs
    UNION SELECT 'en', stopover_code, stopover_en FROM airport_obs
)
SELECT *, count(*) OVER (PARTITION BY lang, place_code) AS labels_of_code,
       count(*) OVER (PARTITION BY lang, place_label) AS codes_of_label
FROM triples WHERE place_code IS NOT NULL AND place_label IS NOT NULL
QUALIFY labels_of_code > 1 OR codes_of_label > 1
