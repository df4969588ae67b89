SELECT base_code, stopover_code, min(month_start) AS first_month, max(month_start) AS last_month,
       count(DISTINCT month_start) FILTER (measure_code = 'PASSENGERS') AS passenger_months,
       count(DISTINCT month_start) FILTER (measure_code IN ('GOODS', 'MAIL')) AS cargo_months,
       count(DISTINCT month_start) FILTER (measure_code = 'OPERATIONS') AS operation_months,
       count(DISTINCT month_start) - operation_months AS months_without_operations,
       date_diff('month', first_month, last_month) + 1 - count(DISTINCT month_start) AS empty_months
FROM route_rows GROUP BY base_code, stopover_code
