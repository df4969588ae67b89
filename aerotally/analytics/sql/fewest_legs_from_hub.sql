WITH RECURSIVE arcs AS (
    SELECT DISTINCT traffic_year, unnest([base_code, stopover_code]) AS src, unnest([stopover_code, base_code]) AS dst
    FROM route_rows WHERE measure_code = 'PASSENGERS' AND obs_value > 0 AND base_code <> stopover_code
), nodes AS (
    SELECT traffic_year, src AS airport_code,
           first_value(src) OVER (PARTITION BY traffic_year ORDER BY count(*) DESC, src) AS hub_code
    FROM arcs GROUP BY traffic_year, src
), paths (traffic_year, airport_code, legs, via_code) USING KEY (traffic_year, airport_code) AS (
    SELECT traffic_year, airport_code, 0, NULL::VARCHAR FROM nodes WHERE airport_code = hub_code
    UNION ALL
    SELECT a.traffic_year, dst, min(p.legs) + 1, min(src)
    FROM paths p JOIN arcs a ON a.traffic_year = p.traffic_year AND src = p.airport_code
    ANTI JOIN recurring.paths seen ON seen.traffic_year = a.traffic_year AND seen.airport_code = dst
    GROUP BY a.traffic_year, dst
)
SELECT * FROM nodes NATURAL LEFT JOIN paths
