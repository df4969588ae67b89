SELECT base_code, stopover_code, movement_code, service_code, measure_code, time_period, obs_value, release_no,
       CASE WHEN min(release_no) OVER cell > 0 THEN 'inserted'
            WHEN obs_value IS DISTINCT FROM first_value(obs_value) OVER cell THEN 'updated'
            ELSE 'kept' END AS outcome
FROM released_cells
WINDOW cell AS (PARTITION BY base_code, stopover_code, movement_code, service_code, measure_code, time_period
                ORDER BY release_no)
QUALIFY lead(release_no) OVER cell IS NULL
