WITH keyed AS (
    SELECT *, (base_code, stopover_code, movement_code, service_code, measure_code, time_period) AS cell
    FROM released_cells
), versions AS (
    SELECT * FROM keyed
    WINDOW releases AS (PARTITION BY cell ORDER BY release_no)
    QUALIFY max(release_no) OVER (PARTITION BY cell) > 0
        AND (row_number() OVER releases = 1 OR obs_value IS DISTINCT FROM lag(obs_value) OVER releases)
)
SELECT base_code, stopover_code, movement_code, service_code, measure_code, time_period,
       release_no AS from_release, lead(release_no) OVER releases AS to_release,
       published_at AS valid_from, lead(published_at) OVER releases AS valid_to, obs_value
FROM versions WINDOW releases AS (PARTITION BY cell ORDER BY release_no)
