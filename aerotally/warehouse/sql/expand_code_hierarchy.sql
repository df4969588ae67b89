WITH RECURSIVE paths AS (
    SELECT place_code, place_code AS ancestor_code, [place_code] AS visited FROM links
    UNION
    SELECT p.place_code, parent_code, list_append(visited, parent_code)
    FROM paths p JOIN links l ON l.place_code = ancestor_code WHERE NOT list_contains(visited, parent_code)
)
SELECT place_code, ancestor_code, (min(len(visited)) - 1)::INTEGER AS distance,
       ancestor_code NOT IN (SELECT place_code FROM links) AS is_root
FROM paths WHERE place_code <> ancestor_code GROUP BY place_code, ancestor_code
