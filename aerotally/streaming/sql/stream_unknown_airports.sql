SELECT stopover_code AS airport_code, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       min(release_no) AS first_release, count(DISTINCT revision_id) AS records
FROM airport_revisions
JOIN levels ON code = stopover_code AND place_level = 'airport'
ANTI JOIN gazetteer ON ident = substr(stopover_code, 4)
ANTI JOIN airport_overrides o
    ON o.airport_code = stopover_code AND abs(o.latitude_deg) <= 90 AND abs(o.longitude_deg) <= 180
GROUP BY ALL
