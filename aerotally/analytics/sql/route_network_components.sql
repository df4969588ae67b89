WITH RECURSIVE arcs AS (
    SELECT DISTINCT traffic_year, unnest([base_code, stopover_code]) AS src, unnest([stopover_code, base_code]) AS dst
    FROM route_rows WHERE measure_code = 'OPERATIONS' AND obs_value > 0 AND base_code <> stopover_code
), reached AS (
    SELECT traffic_year, src AS origin, src FROM arcs
    UNION SELECT traffic_year, origin, dst FROM reached JOIN arcs USING (traffic_year, src)
)
SELECT traffic_year, src AS airport_code, min(origin) AS component_code, count(*) AS component_size
FROM reached GROUP BY ALL
