SELECT base.airport_id AS base_airport_id, stopover.airport_id AS stopover_airport_id,
       aircraft_movement_id, air_service_id, month_start, passengers, goods, mail, operations
FROM wide_rows
JOIN placed_airports base ON base.airport_code = origin_code
JOIN placed_airports stopover ON stopover.airport_code = stopover_code
WHERE table_name = 'airport_obs'
