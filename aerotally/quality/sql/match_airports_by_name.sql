SELECT airport_code, a.airport_name, m.gazetteer_id, m.ident AS matched_ident, m.airport_name AS matched_name,
       similarity
FROM airports a LEFT JOIN name_matches m USING (airport_code) WHERE a.gazetteer_id IS NULL
