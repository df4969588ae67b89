WITH points AS (
    SELECT gazetteer_id, ident, radians(latitude_deg) AS lat, radians(longitude_deg) AS lon
    FROM gazetteer WHERE abs(latitude_deg) <= 90 AND abs(longitude_deg) <= 180
)
SELECT a.gazetteer_id AS left_id, b.gazetteer_id AS right_id,
       2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2
                                     + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS distance_km,
       coalesce(a.ident = b.ident, false) AS same_ident
FROM points a JOIN points b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
WHERE left_id < right_id AND distance_km <= 1
