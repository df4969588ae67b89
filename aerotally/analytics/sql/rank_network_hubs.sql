WITH RECURSIVE arcs AS (
    SELECT src, dst, sum(passengers) AS weight
    FROM (SELECT unnest([base_code, stopover_code]) AS src, unnest([stopover_code, base_code]) AS dst, passengers
          FROM passenger_years)
    WHERE src <> dst GROUP BY ALL HAVING weight > 0
), nodes AS (
    SELECT src AS airport_code, count(*) AS neighbours, sum(weight)::BIGINT AS passengers, count(*) OVER () AS n
    FROM arcs GROUP BY src
), ranks AS (
    SELECT 0 AS iteration, airport_code, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, dst, 0.15 / n + 0.85 * sum(score * weight / passengers)
    FROM ranks JOIN nodes USING (airport_code) JOIN arcs ON src = airport_code
    WHERE iteration < 20 GROUP BY iteration, dst, n
)
SELECT airport_code, neighbours, passengers, score FROM ranks JOIN nodes USING (airport_code) WHERE iteration = 20
