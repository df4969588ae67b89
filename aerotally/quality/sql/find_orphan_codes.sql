WITH used (table_name, column_name, orphan_code) AS (
    SELECT 'airport_obs', 'base_code', base_code FROM airport_obs
    UNION ALL SELECT 'airport_obs', 'stopover_code', stopover_code FROM airport_obs
    UNION ALL SELECT 'airport_revisions', 'base_code', base_code FROM airport_revisions
    UNION ALL SELECT 'airport_revisions', 'stopover_code', stopover_code FROM airport_revisions
    UNION ALL SELECT 'territory_obs', 'territory_code', territory_code FROM territory_obs
    UNION ALL SELECT 'territory_obs', 'stopover_code', stopover_code FROM territory_obs
    UNION ALL SELECT 'airport_overrides', 'airport_code', airport_code FROM airport_overrides
    UNION ALL SELECT 'place_codes', 'parent_code', parent_code FROM place_codes
    UNION ALL SELECT 'place_codes', 'territory_code', territory_code FROM place_codes
)
SELECT *, count(*) AS row_count FROM used
WHERE orphan_code IS NOT NULL
  AND orphan_code NOT IN (SELECT place_code FROM area_codes UNION SELECT place_code FROM place_codes)
GROUP BY ALL
