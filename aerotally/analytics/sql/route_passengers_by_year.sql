SELECT r.*, b.airport_name AS base_name, s.airport_name AS stopover_name,
       b.latitude_deg AS base_latitude, b.longitude_deg AS base_longitude,
       s.latitude_deg AS stopover_latitude, s.longitude_deg AS stopover_longitude
FROM passenger_years r
JOIN placed_airports b ON b.airport_code = base_code
JOIN placed_airports s ON s.airport_code = stopover_code
