SELECT r.*, [b.longitude_deg, s.longitude_deg] AS lons, [b.latitude_deg, s.latitude_deg] AS lats,
       [coalesce(b.airport_name, base_code), coalesce(s.airport_name, stopover_code)] AS names,
       array_to_string(names, ' → ') AS route_label,
       'Passengers: ' || passengers || '<br>Route: ' || route_label AS hover_text
FROM passenger_months r
JOIN placed_airports b ON b.airport_code = base_code AND b.in_range
JOIN placed_airports s ON s.airport_code = stopover_code AND s.in_range
