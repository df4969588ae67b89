WITH calendar AS (
    SELECT base_code, stopover_code,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM passenger_months GROUP BY base_code, stopover_code
), filled AS (
    SELECT calendar.*, m.passengers IS NOT NULL AS observed, coalesce(m.passengers, 0) AS passengers
    FROM calendar NATURAL LEFT JOIN passenger_months m
)
SELECT *, CASE WHEN count(*) OVER twelve = 12 THEN sum(passengers) OVER twelve END::BIGINT AS rolling_12,
       sum(passengers) OVER (PARTITION BY base_code, stopover_code, year(month_start) ORDER BY month_start)::BIGINT
           AS year_to_date
FROM filled WINDOW twelve AS (PARTITION BY base_code, stopover_code ORDER BY month_start ROWS 11 PRECEDING)
