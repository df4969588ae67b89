WITH centred AS (
    SELECT base_code, stopover_code, year(month_start) - avg(year(month_start)) OVER same_month AS x,
           passengers - avg(passengers) OVER same_month AS y
    FROM passenger_months WINDOW same_month AS (PARTITION BY base_code, stopover_code, month(month_start))
), sloped AS (
    SELECT *, sum(x * y) OVER route / sum(x * x) OVER route AS slope
    FROM centred WINDOW route AS (PARTITION BY base_code, stopover_code) QUALIFY count(*) OVER route >= 24
), fitted AS (
    SELECT base_code, stopover_code, count(*) AS months_used, any_value(slope) AS trend,
           sqrt(avg((y - slope * x) ** 2)) AS misfit
    FROM sloped GROUP BY ALL
)
SELECT base_code, stopover_code, months_used, if(abs(trend) <= 1e-6, 0, trend) AS trend_per_year,
       if(misfit <= 1e-6, 0, misfit) AS rmse
FROM fitted
