WITH figures AS (
    SELECT base_code, stopover_code, measure_code, traffic_year, month_start, release_no, sum(obs_value) AS amount
    FROM released_route_rows GROUP BY ALL
), replaced AS (
    SELECT f.* EXCLUDE (release_no, amount), e.release_no, amount AS earlier
    FROM figures f ASOF JOIN (SELECT DISTINCT base_code, traffic_year, release_no FROM figures) e
      ON e.base_code = f.base_code AND e.traffic_year = f.traffic_year AND f.release_no < e.release_no
)
SELECT release_no, measure_code, count(amount - earlier) AS figures_restated,
       count(*) FILTER (amount <> earlier) AS figures_changed, count(*) FILTER (earlier IS NULL) AS figures_added,
       count(*) FILTER (amount IS NULL) AS figures_withdrawn,
       sum(coalesce(amount, 0) - coalesce(earlier, 0))::BIGINT AS net_change,
       sum(abs(coalesce(amount, 0) - coalesce(earlier, 0))) / nullif(sum(earlier), 0) AS relative_change
FROM figures FULL JOIN replaced USING (base_code, stopover_code, measure_code, month_start, release_no)
WHERE release_no > 0 GROUP BY ALL
