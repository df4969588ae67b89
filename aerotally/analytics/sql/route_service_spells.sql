WITH flown AS (
    SELECT base_code, stopover_code, month_start, sum(obs_value) AS amount,
           date_diff('month', lag(month_start) OVER (PARTITION BY base_code, stopover_code ORDER BY month_start),
                     month_start) - 1 AS gap
    FROM route_rows WHERE measure_code = 'OPERATIONS' GROUP BY base_code, stopover_code, month_start HAVING amount > 0
), numbered AS (
    SELECT *, count(*) FILTER (gap > 0) OVER (PARTITION BY base_code, stopover_code ORDER BY month_start) AS spell
    FROM flown
)
SELECT base_code, stopover_code, min(month_start) AS first_month, max(month_start) AS last_month,
       count(*)::INTEGER AS months_flown, sum(amount)::BIGINT AS operations, nullif(max(gap), 0)::INTEGER AS gap_before
FROM numbered GROUP BY base_code, stopover_code, spell
