WITH reported AS (
    SELECT DISTINCT base_code, month_start FROM passenger_months
), compared AS (
    SELECT base_code, month_start AS later, (month_start - INTERVAL 1 YEAR)::DATE AS earlier,
           count(*) OVER (PARTITION BY base_code, year(month_start)) AS months
    FROM reported WHERE (base_code, (month_start - INTERVAL 1 YEAR)::DATE) IN (SELECT * FROM reported)
), routes AS (
    SELECT c.base_code, stopover_code, year(later)::INTEGER AS later_year, months,
           sum(if(measure_code = 'PASSENGERS' AND month_start = earlier, obs_value, 0)) AS p0,
           sum(if(measure_code = 'PASSENGERS' AND month_start = later, obs_value, 0)) AS p1,
           sum(if(measure_code = 'OPERATIONS' AND month_start = earlier, obs_value, 0)) AS f0,
           sum(if(measure_code = 'OPERATIONS' AND month_start = later, obs_value, 0)) AS f1
    FROM compared c JOIN route_rows r
      ON r.base_code = c.base_code AND month(month_start) = month(later) AND month_start IN (earlier, later)
    GROUP BY ALL
)
SELECT base_code, later_year AS traffic_year, months, sum(p0)::BIGINT AS previous_passengers,
       sum(p1)::BIGINT AS passengers, sum(if(p0 = 0, p1, 0))::BIGINT AS opened, sum(if(p1 = 0, -p0, 0))::BIGINT AS closed,
       sum(if(least(p0, p1, f0, f1) > 0, (f1 - f0) * p0 / f0, 0))::DOUBLE AS flights_effect,
       sum(if(least(p0, p1, f0, f1) > 0, p1 - f1 * p0 / f0, 0))::DOUBLE AS load_effect,
       sum(if(least(p0, p1) > 0 AND least(f0, f1) = 0, p1 - p0, 0))::BIGINT AS unexplained
FROM routes GROUP BY ALL
