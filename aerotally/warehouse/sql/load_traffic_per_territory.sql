SELECT island.territory_id AS island_id, stopover.territory_id AS stopover_territory_id,
       aircraft_movement_id, air_service_id, month_start, passengers, goods, mail, operations
FROM wide_rows
JOIN territories island ON island.territory_code = origin_code
JOIN territories stopover ON stopover.territory_code = stopover_code
WHERE table_name = 'territory_obs'
