WITH months AS (
    SELECT territory_code, stopover_code, measure_code, traffic_year, month(month_start)::INTEGER AS month_of_year,
           sum(obs_value) AS amount
    FROM territory_rows
    WHERE month_start IS NOT NULL AND obs_value IS NOT NULL AND movement_code = 'TOTAL' AND service_code = 'COMMERCIAL'
    GROUP BY ALL
), ratios AS (
    SELECT *, amount / avg(amount) OVER one_year AS ratio FROM months
    WINDOW one_year AS (PARTITION BY territory_code, stopover_code, measure_code, traffic_year)
    QUALIFY count(*) OVER one_year = 12 AND sum(amount) OVER one_year > 0
)
SELECT territory_code, stopover_code, measure_code, month_of_year, count(*) AS years_used, avg(ratio) AS seasonal_index
FROM ratios GROUP BY ALL
