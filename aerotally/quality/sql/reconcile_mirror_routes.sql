WITH sides AS (
    SELECT least(base_code, stopover_code) AS first_code, greatest(base_code, stopover_code) AS second_code,
           measure_code, month_start,
           sum(obs_value) FILTER (base_code < stopover_code)::BIGINT AS first_value,
           sum(obs_value) FILTER (base_code > stopover_code)::BIGINT AS second_value
    FROM route_rows WHERE base_code <> stopover_code AND stopover_code IN (SELECT base_code FROM route_rows)
    GROUP BY ALL
)
SELECT *, CASE WHEN first_value + second_value IS NULL THEN 'one_sided'
               WHEN abs(first_value - second_value) > 1e-6 + 1e-5 * second_value THEN 'differ'
               ELSE 'agree' END AS verdict
FROM sides
