WITH months AS (
    SELECT base_code, stopover_code, measure_code, month_start, sum(obs_value)::BIGINT AS amount
    FROM route_rows GROUP BY ALL
), shifted AS (
    SELECT base_code, stopover_code, measure_code, (month_start + INTERVAL 1 YEAR)::DATE AS month_start,
           amount AS previous_amount
    FROM months
)
SELECT *, amount - previous_amount AS difference, difference / nullif(previous_amount, 0) AS growth
FROM months NATURAL LEFT JOIN shifted
